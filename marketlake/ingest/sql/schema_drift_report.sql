SELECT feed, entry.key AS field,
       CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                       WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS item_count, min(load_id) AS first_load_id, max(load_id) AS last_load_id,
       list_contains(string_split(CASE feed
           WHEN 'events' THEN 'event_id event_type listing_id user_id session_id occurred_at'
           WHEN 'users' THEN 'user_id username city province kyc_verified created_at updated_at'
           WHEN 'transactions'
               THEN 'transaction_id listing_id seller_id buyer_id amount_eur fee_eur payment_method created_at updated_at'
           ELSE 'listing_id seller_id title category subcategory brand condition price_eur city status created_at updated_at'
       END, ' '), entry.key) AS declared
FROM page_items, json_each(item) entry
GROUP BY ALL

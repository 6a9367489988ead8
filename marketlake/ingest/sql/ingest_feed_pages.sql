SELECT page_id, item_no, feed, load_id, own_id AS listing_id, item ->> 'seller_id' AS seller_id,
       item ->> 'title' AS title, item ->> 'category' AS category, item ->> 'subcategory' AS subcategory,
       item ->> 'brand' AS brand, item ->> 'condition' AS condition,
       (item ->> 'price_eur')::DECIMAL(10, 2) AS price_eur, item ->> 'city' AS city, item ->> 'status' AS status,
       (item ->> 'created_at')::TIMESTAMP AS created_at,
       CASE WHEN strftime(cursor_at, '%Y-%m-%dT%H:%M:%SZ') = cursor_text THEN cursor_at END AS updated_at
FROM page_items
WHERE feed IN ('listings', 'listings_full')

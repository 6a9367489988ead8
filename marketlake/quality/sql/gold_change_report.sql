WITH early_loads AS (
    SELECT load_id FROM utc_runs WHERE started_at <= TIMESTAMP '2026-09-26'
), early_listings AS (
    SELECT DISTINCT ON (listing_id) * EXCLUDE (load_id) RENAME (price_eur AS current_price_eur),
           date_sub('hour', created_at, updated_at) AS hours_on_market, status = 'sold' AS is_sold
    FROM typed_listing_rows SEMI JOIN early_loads USING (load_id)
    ORDER BY listing_id, updated_at DESC, load_id DESC
), early_sales AS (
    SELECT transaction_id, listing_id, sale.seller_id, buyer_id, amount_eur::DECIMAL(10, 2) AS amount_eur,
           fee_eur::DECIMAL(10, 2) AS fee_eur, payment_method, sale.created_at::TIMESTAMP AS sold_at,
           sold_at::DATE AS sold_date, category, subcategory, brand, city,
           date_sub('hour', early_listings.created_at, sold_at) AS hours_to_sell
    FROM transaction_feed sale SEMI JOIN early_loads USING (load_id) LEFT JOIN early_listings USING (listing_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), early_events AS (
    SELECT event_id, event_type, listing_id, user_id, session_id, occurred_at::TIMESTAMP AS occurred_at,
           occurred_at::TIMESTAMP::DATE AS event_date, category, brand, city
    FROM event_feed SEMI JOIN early_loads USING (load_id) LEFT JOIN early_listings USING (listing_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC) = 1
), early_users AS (
    SELECT DISTINCT ON (user_id) user_id, username, city, province, kyc_verified, created_at::TIMESTAMP AS registered_at,
           (SELECT count(*) FROM early_listings WHERE seller_id = user_id) AS lifetime_listings,
           (SELECT count(*) FROM early_sales WHERE seller_id = user_id) AS lifetime_sales
    FROM user_feed SEMI JOIN early_loads USING (load_id)
    ORDER BY user_id, updated_at DESC, load_id DESC
), cells (model, is_new, id, column_name, value) AS (
    -- Each value is wrapped in a list, so that a null differs from a row that is not there.
    SELECT 'dim_listings', false, * FROM (UNPIVOT early_listings ON [COLUMNS(* EXCLUDE (listing_id))::VARCHAR])
    UNION ALL SELECT 'dim_listings', true, * FROM (UNPIVOT (FROM described_listings) ON [COLUMNS(* EXCLUDE (listing_id))::VARCHAR])
    UNION ALL SELECT 'dim_users', false, * FROM (UNPIVOT early_users ON [COLUMNS(* EXCLUDE (user_id))::VARCHAR])
    UNION ALL SELECT 'dim_users', true, * FROM (UNPIVOT (FROM described_users) ON [COLUMNS(* EXCLUDE (user_id))::VARCHAR])
    UNION ALL SELECT 'fct_transactions', false, * FROM (UNPIVOT early_sales ON [COLUMNS(* EXCLUDE (transaction_id))::VARCHAR])
    UNION ALL SELECT 'fct_transactions', true, * FROM (UNPIVOT (FROM enriched_sales) ON [COLUMNS(* EXCLUDE (transaction_id))::VARCHAR])
    UNION ALL SELECT 'fct_events', false, * FROM (UNPIVOT early_events ON [COLUMNS(* EXCLUDE (event_id))::VARCHAR])
    UNION ALL SELECT 'fct_events', true, * FROM (UNPIVOT (FROM enriched_events) ON [COLUMNS(* EXCLUDE (event_id))::VARCHAR])
), pairs AS (
    SELECT model, column_name, id, any_value(value) FILTER (NOT is_new) AS was, any_value(value) FILTER (is_new) AS now
    FROM cells
    GROUP BY ALL
), compared AS (
    SELECT model, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('dim_listings', 'seller_id title category subcategory brand condition current_price_eur city status created_at updated_at hours_on_market is_sold'),
        ('dim_users', 'username city province kyc_verified registered_at lifetime_listings lifetime_sales'),
        ('fct_transactions', 'listing_id seller_id buyer_id amount_eur fee_eur payment_method sold_at sold_date category subcategory brand city hours_to_sell'),
        ('fct_events', 'event_type listing_id user_id session_id occurred_at event_date category brand city')
    ) models (model, names)
)
SELECT model, column_name,
       count(*) FILTER (was IS NOT NULL AND was[1] IS NULL AND now[1] IS NOT NULL) AS filled,
       count(*) FILTER (now IS NOT NULL AND now[1] IS NULL AND was[1] IS NOT NULL) AS cleared,
       count(*) FILTER (was[1] <> now[1]) AS changed,
       count(now) FILTER (was IS NULL) AS rows_added, count(was) FILTER (now IS NULL) AS rows_removed,
       count(was) FILTER (now IS NOT NULL) AS rows_kept
FROM compared LEFT JOIN pairs USING (model, column_name)
GROUP BY ALL

WITH listings AS (
    SELECT listing_id, price_eur AS amount,
           CASE WHEN status IS NULL OR price_eur IS NULL OR seller_id IS NULL THEN 'not_null'
                WHEN status NOT IN ('active', 'sold', 'removed') THEN 'accepted_values'
                WHEN seller_id NOT IN (SELECT user_id FROM newest_users) THEN 'relationships'
                ELSE 'released' END AS outcome
    FROM newest_listings
)
SELECT model, outcome, count(*) AS records, sum(amount)::DECIMAL(20, 2) AS total_eur
FROM (
    SELECT 'dim_listings' AS model, outcome, amount FROM listings
    UNION ALL SELECT 'dim_users', 'released', NULL FROM newest_users
    UNION ALL
    SELECT 'fct_transactions',
           CASE WHEN listing_id IS NULL OR amount_eur IS NULL THEN 'not_null'
                WHEN listing_id NOT IN (SELECT listing_id FROM listings WHERE outcome = 'released') THEN 'relationships'
                ELSE 'released' END,
           amount_eur
    FROM newest_sales
    UNION ALL
    SELECT 'fct_events',
           CASE WHEN event_type IS NULL THEN 'not_null'
                WHEN event_type NOT IN ('view', 'favorite', 'message', 'bid') THEN 'accepted_values'
                ELSE 'released' END,
           NULL
    FROM newest_events
)
GROUP BY model, outcome

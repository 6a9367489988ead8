WITH days AS (
    SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM listing_versions
), states AS (
    SELECT DISTINCT ON (stock_date, listing_id) stock_date, category, status, price_eur
    FROM days JOIN listing_versions ON updated_at::DATE <= stock_date
    ORDER BY stock_date, listing_id, updated_at DESC
)
SELECT stock_date, category, count(*) AS active_listings, sum(price_eur)::DECIMAL(20, 2) AS asking_value_eur
FROM states
WHERE status = 'active'
GROUP BY ALL

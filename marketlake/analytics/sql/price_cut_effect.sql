WITH per_listing AS (
    SELECT list(price_eur ORDER BY updated_at) AS prices,
           last(category ORDER BY updated_at) AS category, last(status ORDER BY updated_at) AS status
    FROM listing_versions
    GROUP BY listing_id
)
SELECT category, least(len([i FOR i IN range(1, len(prices)) IF prices[i + 1] < prices[i]]), 3)::INT AS price_cuts,
       count(*) AS listing_count, count(*) FILTER (status = 'sold') AS sold_listings,
       avg(if(status = 'sold', 100, 0)) AS conversion_pct,
       avg(prices[-1]::DOUBLE / prices[1]::DOUBLE) FILTER (prices[1] > 0) AS avg_price_ratio
FROM per_listing
GROUP BY 1, 2

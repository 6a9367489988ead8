SELECT CASE grouping(category, brand, city, status, listed_date)
            WHEN 31 THEN 'total' WHEN 15 THEN 'category' WHEN 23 THEN 'brand' WHEN 27 THEN 'city'
            WHEN 29 THEN 'status' WHEN 30 THEN 'listed_date' ELSE 'all' END AS grain,
       category, brand, city, status, listed_date, count(*) AS listing_count,
       count(*) FILTER (is_active) AS active_listings, count(*) FILTER (is_sold) AS sold_listings,
       100 * sold_listings / nullif(listing_count, 0) AS conversion_pct,
       avg(current_price_eur) AS avg_asking_price, avg(hours_on_market) AS avg_hours_on_market
FROM (SELECT *, created_at::DATE AS listed_date, status = 'active' AS is_active FROM described_listings)
GROUP BY GROUPING SETS ((), category, brand, city, status, listed_date, (category, brand, city, status, listed_date))

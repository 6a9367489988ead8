SELECT 'total_gmv' AS tile, NULL::VARCHAR AS label, sum(amount_eur)::DOUBLE AS value FROM newest_sales
UNION ALL SELECT 'sales', NULL, count(*) FROM newest_sales
UNION ALL SELECT 'conversion', NULL, avg(if(status = 'sold', 100, 0)) FROM newest_listings
UNION ALL SELECT 'median_hours', NULL, median(hours_to_sell) FROM enriched_sales
UNION ALL SELECT 'gmv_by_day', sold_date::VARCHAR, sum(amount_eur) FROM enriched_sales GROUP BY sold_date
UNION ALL SELECT 'gmv_by_category', category, sum(amount_eur) FROM enriched_sales GROUP BY category
UNION ALL SELECT 'engagement', event_type, count(*) FROM newest_events GROUP BY event_type
UNION ALL
SELECT 'conversion_by_category', category, (2000 * count(*) FILTER (status = 'sold') + count(*)) // (2 * count(*)) / 10
FROM newest_listings GROUP BY category
UNION ALL
SELECT 'gmv_by_kyc', if(kyc_verified, 'verified', 'not verified'), sum(amount_eur)
FROM newest_sales LEFT JOIN newest_users ON seller_id = user_id GROUP BY 2

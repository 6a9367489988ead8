SELECT CASE grouping(sold_date, seller_kyc, category, brand, city, payment_method)
            WHEN 63 THEN 'total' WHEN 31 THEN 'sold_date' WHEN 47 THEN 'seller_kyc' WHEN 55 THEN 'category'
            WHEN 59 THEN 'brand' WHEN 61 THEN 'city' WHEN 62 THEN 'payment_method' ELSE 'all' END AS grain,
       sold_date, seller_kyc, category, brand, city, payment_method,
       sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur, sum(fee_eur)::DECIMAL(20, 2) AS fee_revenue_eur,
       count(*) AS sales_count, avg(amount_eur) AS avg_sale_price,
       avg(hours_to_sell) AS avg_hours_to_sell, median(hours_to_sell) AS median_hours_to_sell
FROM (SELECT *, (SELECT kyc_verified FROM newest_users WHERE user_id = seller_id) AS seller_kyc FROM enriched_sales)
GROUP BY GROUPING SETS (
    (), sold_date, seller_kyc, category, brand, city, payment_method,
    (sold_date, seller_kyc, category, brand, city, payment_method)
)

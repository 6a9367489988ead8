SELECT count(*) AS sales_count, sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur, avg(amount_eur) AS avg_sale_price,
       avg(hours_to_sell) AS avg_hours_to_sell, median(hours_to_sell) AS median_hours_to_sell
FROM enriched_sales
WHERE category = 'Cycling' AND city = 'Veldermond'

SELECT sold_date, category, count(*) AS sales_count, sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur
FROM enriched_sales
GROUP BY ALL

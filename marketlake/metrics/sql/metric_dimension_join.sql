SELECT seller.kyc_verified AS seller_kyc, sale.city, sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur, count(*) AS sales_count
FROM enriched_sales sale LEFT JOIN newest_users seller ON seller_id = user_id
GROUP BY ALL

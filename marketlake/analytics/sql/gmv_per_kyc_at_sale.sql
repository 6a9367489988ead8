SELECT kyc_at_sale, kyc_now, count(*) AS sales_count, sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur
FROM (
    SELECT amount_eur,
           (SELECT kyc_verified FROM user_feed WHERE user_id = seller_id AND updated_at::TIMESTAMP <= sale.created_at
            ORDER BY updated_at DESC, load_id DESC LIMIT 1) AS kyc_at_sale,
           (SELECT kyc_verified FROM newest_users WHERE user_id = seller_id) AS kyc_now
    FROM newest_sales sale
)
GROUP BY ALL

WITH sellers AS (
    SELECT category, seller_id, sum(amount_eur)::DECIMAL(20, 2) AS gmv_eur, count(*) AS sales_count
    FROM enriched_sales
    WHERE seller_id IS NOT NULL AND amount_eur IS NOT NULL
    GROUP BY ALL
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY gmv_eur DESC, seller_id)::INT AS seller_rank,
       seller_id, username, kyc_verified, gmv_eur, sales_count,
       100 * gmv_eur::DOUBLE / nullif(sum(gmv_eur) OVER (PARTITION BY category), 0) AS share_pct
FROM sellers LEFT JOIN newest_users ON seller_id = user_id
QUALIFY seller_rank <= 10

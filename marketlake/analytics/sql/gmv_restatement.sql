WITH delivered AS (
    SELECT transaction_id, created_at::TIMESTAMP::DATE AS sold_date, amount_eur::DECIMAL(10, 2) AS amount_eur,
           load_id, started_at
    FROM transaction_feed JOIN utc_runs USING (load_id)
), known_at_report AS (
    SELECT DISTINCT ON (day, transaction_id) day, sold_date, amount_eur
    FROM (SELECT DISTINCT sold_date AS day FROM delivered) JOIN delivered ON started_at <= day + INTERVAL 30 HOUR
    ORDER BY day, transaction_id, load_id DESC
)
SELECT sold_date, count(*) FILTER (reported) AS reported_sales, count(*) FILTER (NOT reported) AS final_sales,
       coalesce(sum(amount_eur) FILTER (reported), 0)::DECIMAL(20, 2) AS reported_gmv_eur,
       coalesce(sum(amount_eur) FILTER (NOT reported), 0)::DECIMAL(20, 2) AS final_gmv_eur,
       (final_gmv_eur - reported_gmv_eur)::DECIMAL(20, 2) AS restated_eur
FROM (
    SELECT sold_date, amount_eur, true AS reported FROM known_at_report WHERE day = sold_date
    UNION ALL SELECT created_at::DATE, amount_eur, false FROM newest_sales
)
GROUP BY sold_date

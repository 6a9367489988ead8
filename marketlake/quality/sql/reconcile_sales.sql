WITH paired AS (
    SELECT transaction_id, amount_eur, fee_eur, price_eur, status, listing.listing_id IS NOT NULL AS known,
           CASE WHEN amount_eur > 50 THEN round(amount_eur * 0.02, 2) WHEN amount_eur <= 50 THEN 0 END::DECIMAL(10, 2) AS due
    FROM newest_sales sale LEFT JOIN newest_listings listing ON sale.listing_id = listing.listing_id
)
SELECT 'fee_differs' AS issue, transaction_id AS record_id, due AS expected_eur, fee_eur AS actual_eur
FROM paired WHERE due IS DISTINCT FROM fee_eur
UNION ALL
SELECT 'amount_differs', transaction_id, price_eur, amount_eur FROM paired WHERE known AND price_eur IS DISTINCT FROM amount_eur
UNION ALL
SELECT 'listing_not_sold', transaction_id, NULL, NULL FROM paired WHERE known AND status IS DISTINCT FROM 'sold'
UNION ALL
SELECT 'unknown_listing', transaction_id, NULL, NULL FROM paired WHERE NOT known
UNION ALL
SELECT 'sold_without_sale', listing_id, NULL, NULL
FROM newest_listings ANTI JOIN newest_sales USING (listing_id) WHERE status = 'sold'

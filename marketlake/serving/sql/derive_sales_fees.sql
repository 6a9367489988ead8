SELECT 't' || listing_id[2:] AS transaction_id, listing_id, seller_id, price_eur AS amount_eur,
       CASE WHEN price_eur > 50 THEN round(price_eur * 0.02, 2) WHEN price_eur <= 50 THEN 0 END::DECIMAL(10, 2) AS fee_eur,
       updated_at AS sold_at
FROM newest_listings
WHERE status = 'sold'

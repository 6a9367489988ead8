SELECT 'listings_current' AS model, 'seller_id' AS column_name, listing_id AS record_id, seller_id AS missing_value
FROM newest_listings WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT user_id FROM user_feed)
UNION ALL
SELECT 'fct_transactions', 'listing_id', transaction_id, listing_id
FROM newest_sales WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listing_feed)

SELECT 'listings_current' AS model, 'status' AS column_name, listing_id AS record_id FROM newest_listings WHERE status IS NULL
UNION ALL SELECT 'listings_current', 'price_eur', listing_id FROM newest_listings WHERE price_eur IS NULL
UNION ALL SELECT 'listings_current', 'seller_id', listing_id FROM newest_listings WHERE seller_id IS NULL
UNION ALL SELECT 'transactions', 'listing_id', transaction_id FROM newest_sales WHERE listing_id IS NULL
UNION ALL SELECT 'transactions', 'amount_eur', transaction_id FROM newest_sales WHERE amount_eur IS NULL
UNION ALL SELECT 'fct_events', 'event_type', event_id FROM newest_events WHERE event_type IS NULL

WITH counted (models, column_name, rule, failures) AS (
    SELECT ['listings_current', 'dim_listings'], 'listing_id', 'unique', count(listing_id) - count(DISTINCT listing_id) FROM newest_listings
    UNION ALL SELECT ['listings_current', 'dim_listings'], 'listing_id', 'not_null', count(*) - count(listing_id) FROM newest_listings
    UNION ALL SELECT ['listing_price_history'], 'listing_id', 'not_null', count(*) - count(listing_id) FROM listing_versions
    UNION ALL SELECT ['listings_current'], 'status', 'not_null', count(*) - count(status) FROM newest_listings
    UNION ALL SELECT ['listings_current'], 'price_eur', 'not_null', count(*) - count(price_eur) FROM newest_listings
    UNION ALL SELECT ['listings_current'], 'seller_id', 'not_null', count(*) - count(seller_id) FROM newest_listings
    UNION ALL SELECT ['users', 'dim_users'], 'user_id', 'unique', count(user_id) - count(DISTINCT user_id) FROM newest_users
    UNION ALL SELECT ['users', 'dim_users'], 'user_id', 'not_null', count(*) - count(user_id) FROM newest_users
    UNION ALL SELECT ['transactions', 'fct_transactions'], 'transaction_id', 'unique', count(transaction_id) - count(DISTINCT transaction_id) FROM newest_sales
    UNION ALL SELECT ['transactions', 'fct_transactions'], 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM newest_sales
    UNION ALL SELECT ['transactions', 'fct_transactions'], 'listing_id', 'not_null', count(*) - count(listing_id) FROM newest_sales
    UNION ALL SELECT ['transactions', 'fct_transactions'], 'amount_eur', 'not_null', count(*) - count(amount_eur) FROM newest_sales
    UNION ALL SELECT ['events', 'fct_events'], 'event_id', 'unique', count(event_id) - count(DISTINCT event_id) FROM newest_events
    UNION ALL SELECT ['events', 'fct_events'], 'event_id', 'not_null', count(*) - count(event_id) FROM newest_events
    UNION ALL SELECT ['fct_events'], 'event_type', 'not_null', count(*) - count(event_type) FROM newest_events
    UNION ALL
    SELECT ['listings_current'], 'status', 'accepted_values', count(DISTINCT status)
    FROM newest_listings WHERE status NOT IN ('active', 'sold', 'removed')
    UNION ALL
    SELECT ['events'], 'event_type', 'accepted_values', count(DISTINCT event_type)
    FROM newest_events WHERE event_type NOT IN ('view', 'favorite', 'message', 'bid')
    UNION ALL
    SELECT ['listings_current'], 'seller_id', 'relationships', count(seller_id)
    FROM newest_listings WHERE seller_id NOT IN (SELECT user_id FROM user_feed)
    UNION ALL
    SELECT ['fct_transactions'], 'listing_id', 'relationships', count(listing_id)
    FROM newest_sales WHERE listing_id NOT IN (SELECT listing_id FROM listing_feed)
)
SELECT unnest(models) AS model, column_name, rule, failures, if(failures = 0, 'pass', 'fail') AS status FROM counted

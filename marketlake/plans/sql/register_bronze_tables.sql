SELECT 'listings' AS table_name, count(*) AS row_count, 13::BIGINT AS column_count,
       count(DISTINCT listing_id) AS distinct_ids, max(updated_at::TIMESTAMP) AS newest_at FROM listing_feed
UNION ALL SELECT 'users', count(*), 8, count(DISTINCT user_id), max(updated_at::TIMESTAMP) FROM user_feed
UNION ALL SELECT 'transactions', count(*), 10, count(DISTINCT transaction_id), max(updated_at::TIMESTAMP) FROM transaction_feed
UNION ALL SELECT 'events', count(*), 7, count(DISTINCT event_id), max(occurred_at::TIMESTAMP) FROM event_feed
UNION ALL SELECT 'listings_full', count(*), 12, count(DISTINCT listing_id), max(updated_at) FROM newest_extract

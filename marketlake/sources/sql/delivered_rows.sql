SELECT 'listings' AS feed, [listing_id, updated_at] AS record, updated_at::TIMESTAMP AS cursor_at, load_id FROM listing_feed
UNION ALL SELECT 'users', [user_id, updated_at], updated_at::TIMESTAMP, load_id FROM user_feed
UNION ALL SELECT 'transactions', [transaction_id], updated_at::TIMESTAMP, load_id FROM transaction_feed
UNION ALL SELECT 'events', [event_id], occurred_at::TIMESTAMP, load_id FROM event_feed

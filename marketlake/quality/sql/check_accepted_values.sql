SELECT 'listings_current' AS model, 'status' AS column_name, status AS value, count(*) AS occurrences
FROM newest_listings WHERE status NOT IN ('active', 'sold', 'removed') GROUP BY status
UNION ALL
SELECT 'events', 'event_type', event_type, count(*)
FROM newest_events WHERE event_type NOT IN ('view', 'favorite', 'message', 'bid') GROUP BY event_type

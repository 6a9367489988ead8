WITH stored AS (
    SELECT feed, record[1] AS own_id, cursor_at, load_id FROM delivered_rows
    UNION ALL
    SELECT feed, own_id, cursor_at, load_id FROM offered_records WHERE watermark IS NULL OR cursor_at > watermark
), readings AS (
    SELECT DISTINCT load_id, unnest(['listings', 'users', 'transactions', 'events', 'listings_full']) AS table_name
    FROM feed_pages
)
SELECT readings.load_id, table_name, count(own_id) AS row_count, count(DISTINCT own_id) AS distinct_ids,
       max(cursor_at) AS newest_at
FROM (
    SELECT *, (SELECT max(load_id) FROM feed_pages
               WHERE feed = 'listings_full' AND load_id <= readings.load_id) AS newest_extract_load
    FROM readings
) readings
LEFT JOIN stored ON feed = table_name
                AND if(feed = 'listings_full', stored.load_id = newest_extract_load, stored.load_id <= readings.load_id)
GROUP BY ALL

SELECT feed, checked_at, newest_at, date_sub('second', newest_at, checked_at) AS age_seconds,
       CASE WHEN age_seconds <= 12 * 3600 THEN 'pass'
            WHEN feed = 'events' OR age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'listings' AS feed, max(updated_at::TIMESTAMP) AS newest_at FROM listing_feed
    UNION ALL SELECT 'events', max(occurred_at::TIMESTAMP) FROM event_feed
), (VALUES (TIMESTAMP '2026-10-03 12:00:00'), ('2026-10-04 06:00:00'), ('2026-10-05 06:00:00')) moments (checked_at)

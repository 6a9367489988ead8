WITH loads AS (SELECT feed, load_id, max(cursor_at) AS newest FROM delivered_rows GROUP BY ALL)
SELECT *, date_sub('second', newest_at, started_at) AS age_seconds,
       CASE WHEN age_seconds <= 12 * 3600 THEN 'pass'
            WHEN feed = 'events' OR age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT feed, load_id, started_at,
           (SELECT max(newest) FROM loads WHERE loads.feed = feeds.feed AND loads.load_id < run.load_id) AS newest_at
    FROM utc_runs run, (VALUES ('listings'), ('events')) feeds (feed)
)

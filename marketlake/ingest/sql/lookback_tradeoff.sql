WITH loads AS (
    SELECT feed, load_id, max(cursor_at) AS newest FROM delivered_rows GROUP BY ALL
), marks AS (
    SELECT feed, load_id, (SELECT max(newest) FROM loads e WHERE e.feed = l.feed AND e.load_id < l.load_id) AS mark
    FROM loads l
), per_record AS (
    SELECT feed, lookback_hours, record,
           count(DISTINCT load_id) FILTER (mark IS NULL OR cursor_at > mark - to_hours(lookback_hours)) AS times_taken
    FROM delivered_rows JOIN marks USING (feed, load_id), unnest([0, 1, 6, 24, 168, 672]) options (lookback_hours)
    GROUP BY ALL
)
SELECT feed, lookback_hours, count(*) AS records, count(*) FILTER (times_taken = 0) AS records_lost,
       sum(greatest(times_taken - 1, 0))::BIGINT AS repeats_loaded
FROM per_record
GROUP BY ALL

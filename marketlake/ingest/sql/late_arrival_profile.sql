WITH loads AS (
    SELECT feed, load_id, max(cursor_at) AS newest FROM delivered_rows GROUP BY ALL
), firsts AS (
    SELECT feed, record, min(load_id) AS load_id, arg_min(cursor_at, load_id) AS cursor_at,
           count(DISTINCT load_id) AS times_delivered
    FROM delivered_rows
    GROUP BY feed, record
), timed AS (
    SELECT feed, cursor_at, times_delivered, date_sub('second', cursor_at, started_at) AS delay,
           (SELECT max(newest) FROM loads WHERE loads.feed = firsts.feed AND loads.load_id < firsts.load_id) AS mark
    FROM firsts JOIN utc_runs ON firsts.load_id = utc_runs.load_id
)
SELECT feed, cursor_at::DATE AS cursor_date, count(*) AS records, count(*) FILTER (times_delivered > 1) AS redelivered,
       count(*) FILTER (cursor_at <= mark) AS behind_watermark,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM timed
GROUP BY ALL

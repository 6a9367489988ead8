WITH loads AS (
    SELECT feed, load_id, max(cursor_at) AS newest FROM delivered_rows GROUP BY ALL
), marks AS (
    SELECT feed, load_id, newest,
           greatest(CASE feed WHEN 'users' THEN TIMESTAMP '2026-07-01' WHEN 'events' THEN TIMESTAMP '2026-08-21'
                              ELSE TIMESTAMP '2026-08-15' END,
                    (SELECT max(newest) FROM loads e WHERE e.feed = l.feed AND e.load_id < l.load_id)) AS mark
    FROM loads l
)
SELECT feed, load_id, count(*) AS offered, count(*) FILTER (cursor_at > mark) AS taken,
       count(*) FILTER (cursor_at > mark - INTERVAL 6 HOUR) AS taken_with_lookback,
       mark AS watermark_before, greatest(mark, newest) AS watermark_after
FROM delivered_rows JOIN marks USING (feed, load_id)
GROUP BY ALL

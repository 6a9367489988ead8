WITH loads AS (
    SELECT feed, load_id,
           (SELECT count(*) FROM page_items i
            WHERE i.feed = p.feed AND i.load_id = p.load_id AND reason IS NOT NULL) AS rejected,
           (SELECT count(*) FROM delivered_rows d WHERE d.feed = p.feed) AS first_rows,
           coalesce((SELECT max(cursor_at) FROM delivered_rows d WHERE d.feed = p.feed),
                    CASE feed WHEN 'users' THEN TIMESTAMP '2026-07-01' WHEN 'events' THEN TIMESTAMP '2026-08-21'
                              ELSE TIMESTAMP '2026-08-15' END) AS first_watermark
    FROM (SELECT DISTINCT feed, load_id FROM feed_pages) p
), counted AS (
    SELECT feed, load_id, rejected, first_rows, first_watermark, max(cursor_at) AS newest,
           count(*) FILTER (cursor_at <= watermark) AS skipped,
           count(own_id) FILTER (watermark IS NULL OR cursor_at > watermark) AS written
    FROM loads LEFT JOIN offered_records USING (feed, load_id)
    GROUP BY ALL
)
SELECT feed, load_id, rejected, skipped, written,
       if(feed = 'listings_full', written, first_rows + sum(written) OVER so_far)::BIGINT AS table_rows,
       if(feed = 'listings_full', NULL, greatest(first_watermark, max(newest) OVER so_far)) AS watermark
FROM counted
WINDOW so_far AS (PARTITION BY feed ORDER BY load_id)

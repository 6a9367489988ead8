-- A skipped record is never newer than the watermark, so every earlier record may count towards it.
SELECT *,
       CASE WHEN feed <> 'listings_full' THEN greatest(
           coalesce((SELECT max(cursor_at) FROM delivered_rows stored WHERE stored.feed = offered.feed),
                    CASE feed WHEN 'users' THEN TIMESTAMP '2026-07-01' WHEN 'events' THEN TIMESTAMP '2026-08-21'
                              ELSE TIMESTAMP '2026-08-15' END),
           max(cursor_at) OVER (PARTITION BY feed ORDER BY load_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       ) END AS watermark
FROM (
    SELECT DISTINCT ON (feed, load_id, own_id, cursor_at) *
    FROM page_items
    WHERE reason IS NULL
    ORDER BY feed, load_id, own_id, cursor_at, page_id DESC, item_no DESC
) offered

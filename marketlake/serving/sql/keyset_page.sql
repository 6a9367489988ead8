WITH beyond AS (
    SELECT row_number() OVER (ORDER BY occurred_at, event_id)::INT AS item_no, * EXCLUDE (load_id),
           count(*) OVER () > 500 AS has_more
    FROM newest_events
    WHERE (occurred_at, event_id) > (TIMESTAMP '2026-09-20 12:00:00', 'e00000400-000')
)
SELECT *,
       (SELECT strftime(occurred_at, '%Y-%m-%dT%H:%M:%SZ|') || event_id FROM beyond WHERE item_no = 500 AND has_more) AS next_cursor
FROM beyond
WHERE item_no <= 500

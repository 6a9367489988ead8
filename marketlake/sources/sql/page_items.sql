SELECT *,
       item ->> (CASE feed WHEN 'users' THEN 'user_id' WHEN 'events' THEN 'event_id'
                           WHEN 'transactions' THEN 'transaction_id' ELSE 'listing_id' END) AS own_id,
       item ->> (CASE feed WHEN 'events' THEN 'occurred_at' ELSE 'updated_at' END) AS cursor_text,
       try_strptime(cursor_text, '%Y-%m-%dT%H:%M:%SZ') AS cursor_at,
       CASE WHEN own_id IS NULL THEN 'missing_id'
            WHEN cursor_text IS NULL THEN 'missing_cursor'
            WHEN strftime(cursor_at, '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM cursor_text THEN 'bad_cursor' END AS reason
FROM (
    SELECT page_id, feed, load_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, json_extract(body, '$.items[*]') AS items FROM readable_pages)
)

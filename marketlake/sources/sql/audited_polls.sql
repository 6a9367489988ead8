WITH RECURSIVE counted AS (
    SELECT DISTINCT ON (poll_id, request_cursor)
           poll_id, page_id, request_cursor, body ->> 'next_cursor' AS next_cursor,
           json_array_length(body, '$.items')::BIGINT AS items
    FROM readable_pages
    ORDER BY poll_id, request_cursor, page_id
), walk AS (
    SELECT poll_id, [page_id] AS visited, items, next_cursor FROM counted WHERE request_cursor IS NULL
    UNION ALL
    SELECT walk.poll_id, list_append(visited, page_id), walk.items + counted.items, counted.next_cursor
    FROM walk JOIN counted ON walk.poll_id = counted.poll_id AND walk.next_cursor = counted.request_cursor
    WHERE NOT list_contains(visited, page_id)
), ends AS (
    SELECT DISTINCT ON (poll_id) poll_id, len(visited) AS pages, items, next_cursor
    FROM walk
    ORDER BY poll_id, len(visited) DESC
)
SELECT poll.poll_id, feed, load_id, pages_landed, coalesce(pages, 0) AS pages_walked, coalesce(items, 0) AS items_walked,
       (SELECT count(*) FROM counted WHERE counted.poll_id = poll.poll_id) - coalesce(pages, 0) AS pages_stranded,
       pages IS NOT NULL AND next_cursor IS NULL AS complete, next_cursor AS resume_cursor
FROM (SELECT poll_id, feed, load_id, count(*) AS pages_landed FROM feed_pages GROUP BY ALL) poll
LEFT JOIN ends ON poll.poll_id = ends.poll_id

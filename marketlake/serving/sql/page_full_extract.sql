WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY extracted_at ORDER BY created_at, listing_id) AS place,
           count(*) OVER (PARTITION BY extracted_at) AS places
    FROM (SELECT DISTINCT extracted_at, listing_id, created_at FROM typed_extract_rows)
), cursors AS (
    SELECT extracted_at, place // 500 AS page_no,
           translate(base64(encode(strftime(created_at, '%Y-%m-%dT%H:%M:%SZ|') || listing_id)), '+/', '-_') AS next_cursor
    FROM numbered
    WHERE place % 500 = 0 AND place < places
)
SELECT extracted_at, listing_id, created_at, page_no, ((place - 1) % 500 + 1)::INT AS item_no,
       next_cursor IS NOT NULL AS has_more, next_cursor
FROM (SELECT *, (place + 499) // 500 AS page_no FROM numbered) LEFT JOIN cursors USING (extracted_at, page_no)

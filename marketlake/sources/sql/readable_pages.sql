SELECT *
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM feed_pages)
WHERE json_type(body, '$.items') = 'ARRAY'

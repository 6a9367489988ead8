SELECT feed, cursor_at::DATE AS cursor_date, count(*) AS row_count, count(DISTINCT record[1]) AS distinct_ids,
       count(DISTINCT load_id) AS loads, max(cursor_at) AS newest_at, ceil(count(*) / 5000000)::BIGINT AS file_count
FROM delivered_rows
GROUP BY feed, cursor_date

SELECT user_id, date_trunc('hour', occurred_at) AS hour_start, session_key,
       count(*) AS event_count, count(DISTINCT listing_id) AS listing_count,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(*) FILTER (session_id IS DISTINCT FROM session_key) AS mismatched_events
FROM (SELECT *, 's' || user_id[2:] || strftime(occurred_at, '-%Y%m%d%H') AS session_key FROM newest_events)
WHERE user_id IS NOT NULL
GROUP BY ALL

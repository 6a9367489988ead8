SELECT event_id, user_id, occurred_at, session_id, 's' || user_id[2:] || strftime(occurred_at, '-%Y%m%d%H') AS session_key
FROM newest_events

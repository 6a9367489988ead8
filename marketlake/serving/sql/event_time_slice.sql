SELECT * EXCLUDE (load_id)
FROM newest_events
WHERE occurred_at > TIMESTAMP '2026-09-26 12:00:00' AND occurred_at <= TIMESTAMP '2026-09-27 12:00:00'

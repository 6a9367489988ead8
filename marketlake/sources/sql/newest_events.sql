SELECT DISTINCT ON (event_id)
       event_id, event_type, listing_id, user_id, session_id, occurred_at::TIMESTAMP AS occurred_at, load_id
FROM event_feed
ORDER BY event_id, load_id DESC

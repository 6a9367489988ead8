SELECT page_id, item_no, load_id, own_id AS event_id, item ->> 'event_type' AS event_type,
       item ->> 'listing_id' AS listing_id, item ->> 'user_id' AS user_id, item ->> 'session_id' AS session_id,
       cursor_at AS occurred_at
FROM page_items
WHERE feed = 'events' AND reason IS NULL

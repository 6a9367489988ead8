SELECT date_trunc('hour', occurred_at) AS hour_start, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT listing_id) AS unique_listings,
       count(*) FILTER (event_type = 'bid') AS bids, count(*) FILTER (event_type = 'message') AS messages
FROM newest_events
GROUP BY ALL

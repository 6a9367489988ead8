SELECT listing_id, category, status,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'favorite') AS favorites,
       count(*) FILTER (event_type = 'message') AS messages, count(*) FILTER (event_type = 'bid') AS bids,
       count(DISTINCT user_id) AS unique_users,
       min(date_sub('hour', created_at, occurred_at)) FILTER (event_type = 'bid') AS hours_to_first_bid
FROM newest_listings LEFT JOIN newest_events USING (listing_id)
GROUP BY ALL

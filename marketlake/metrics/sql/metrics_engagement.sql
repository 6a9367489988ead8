SELECT CASE grouping(event_date, event_type, category, city)
            WHEN 15 THEN 'total' WHEN 7 THEN 'event_date' WHEN 11 THEN 'event_type' WHEN 13 THEN 'category'
            WHEN 14 THEN 'city' ELSE 'all' END AS grain,
       event_date, event_type, category, city, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT listing_id) AS unique_listings,
       count(*) FILTER (event_type = 'bid') AS bids, count(*) FILTER (event_type = 'message') AS messages
FROM enriched_events
GROUP BY GROUPING SETS ((), event_date, event_type, category, city, (event_date, event_type, category, city))

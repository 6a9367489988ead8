WITH viewers AS (
    SELECT user_id, listing_id, min(occurred_at) AS viewed_at
    FROM newest_events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND listing_id IS NOT NULL
    GROUP BY ALL
), writers AS (
    SELECT *, (SELECT min(occurred_at) FROM newest_events e
               WHERE e.user_id = p.user_id AND e.listing_id = p.listing_id
                 AND event_type = 'message' AND occurred_at >= viewed_at) AS messaged_at
    FROM viewers p
), bidders AS (
    SELECT *, (SELECT min(occurred_at) FROM newest_events e
               WHERE e.user_id = p.user_id AND e.listing_id = p.listing_id
                 AND event_type = 'bid' AND occurred_at >= messaged_at) AS bid_at
    FROM writers p
), buyers AS (
    SELECT *, (SELECT min(created_at) FROM newest_sales s
               WHERE s.buyer_id = p.user_id AND s.listing_id = p.listing_id AND created_at >= bid_at) AS bought_at
    FROM bidders p
)
SELECT category, count(*) AS viewed, count(messaged_at) AS messaged, count(bid_at) AS bid, count(bought_at) AS bought
FROM buyers LEFT JOIN newest_listings USING (listing_id)
GROUP BY ALL

WITH numbered AS (
    SELECT listing_id, updated_at, row_number() OVER (ORDER BY updated_at, listing_id) AS place, count(*) OVER () AS places
    FROM newest_listings
)
SELECT (place + 499) // 500 AS page_no, count(*) AS item_count,
       arg_min(listing_id, place) AS first_listing_id, arg_max(listing_id, place) AS last_listing_id,
       if(bool_and(place < places), strftime(max(updated_at), '%Y-%m-%dT%H:%M:%SZ|') || last_listing_id, NULL) AS next_cursor,
       bool_and(place < places) AS has_more
FROM numbered
GROUP BY page_no

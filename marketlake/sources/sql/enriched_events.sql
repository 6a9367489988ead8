SELECT event.* EXCLUDE (load_id), occurred_at::DATE AS event_date, category, brand, city
FROM newest_events event LEFT JOIN newest_listings listing ON event.listing_id = listing.listing_id

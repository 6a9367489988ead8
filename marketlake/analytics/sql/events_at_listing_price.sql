SELECT event_id, event_type, event.listing_id, occurred_at, price_eur, status, updated_at AS valid_from
FROM newest_events event
ASOF LEFT JOIN listing_versions version ON event.listing_id = version.listing_id AND occurred_at >= updated_at

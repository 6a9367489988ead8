WITH sightings AS (
    SELECT DISTINCT listing_id, price_eur, extracted_at, extract_no
    FROM typed_extract_rows JOIN numbered_extracts USING (extracted_at)
)
SELECT seen.listing_id, gone.extracted_at AS deleted_at, seen.extracted_at AS last_seen_at,
       seen.price_eur AS last_price_eur, state.status AS feed_status,
       EXISTS (SELECT 1 FROM sightings s WHERE s.listing_id = seen.listing_id AND s.extract_no > gone.extract_no) AS came_back
FROM sightings seen
JOIN numbered_extracts gone ON gone.extract_no = seen.extract_no + 1
LEFT JOIN states_at_extracts state ON state.listing_id = seen.listing_id AND state.extracted_at = gone.extracted_at
WHERE NOT EXISTS (SELECT 1 FROM sightings s WHERE s.listing_id = seen.listing_id AND s.extract_no = gone.extract_no)

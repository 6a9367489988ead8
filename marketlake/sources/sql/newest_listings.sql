SELECT DISTINCT ON (listing_id) * EXCLUDE (load_id)
FROM listing_versions
ORDER BY listing_id, updated_at DESC

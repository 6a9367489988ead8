SELECT DISTINCT ON (listing_id) * EXCLUDE (load_id)
FROM listing_versions
WHERE updated_at <= TIMESTAMP '2026-09-20 12:00:00'
ORDER BY listing_id, updated_at DESC

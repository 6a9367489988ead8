SELECT *
FROM (
    SELECT DISTINCT ON (listing_id) * EXCLUDE (load_id)
    FROM listing_versions
    WHERE updated_at <= TIMESTAMP '2026-09-05'
    ORDER BY listing_id, updated_at DESC
)
WHERE status = 'active'

SELECT DISTINCT ON (listing_id, updated_at) *
FROM typed_listing_rows
ORDER BY listing_id, updated_at, load_id DESC

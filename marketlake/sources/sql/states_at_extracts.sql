SELECT DISTINCT ON (extracted_at, listing_id) extracted_at, listing_id, updated_at, price_eur, status
FROM numbered_extracts JOIN listing_versions ON updated_at <= extracted_at
ORDER BY extracted_at, listing_id, updated_at DESC

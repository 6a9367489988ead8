SELECT * EXCLUDE (extracted_at)
FROM typed_extract_rows
WHERE extracted_at = (SELECT max(extracted_at) FROM typed_extract_rows)

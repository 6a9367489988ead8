SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS extract_no
FROM (SELECT DISTINCT extracted_at FROM typed_extract_rows)

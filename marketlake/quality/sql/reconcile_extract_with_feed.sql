SELECT extracted_at, listing_id,
       CASE WHEN seen.updated_at IS NULL THEN if(state.status = 'active', 'missing_from_extract', NULL)
            WHEN state.updated_at IS NULL THEN 'not_in_feed'
            WHEN state.status IS DISTINCT FROM 'active' THEN 'not_active_in_feed'
            WHEN seen.updated_at <> state.updated_at THEN 'version_differs'
            WHEN seen.price_eur IS DISTINCT FROM state.price_eur THEN 'price_differs' END AS issue,
       seen.updated_at AS extract_updated_at, state.updated_at AS feed_updated_at,
       seen.price_eur AS extract_price_eur, state.price_eur AS feed_price_eur
FROM (SELECT DISTINCT * FROM typed_extract_rows) seen FULL JOIN states_at_extracts state USING (extracted_at, listing_id)
WHERE issue IS NOT NULL

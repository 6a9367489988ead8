SELECT *, count(*) AS occurrences
FROM (
    SELECT 'transaction_feed' AS source, 'transaction_id' AS column_name, transaction_id AS value FROM transaction_feed
    UNION ALL SELECT 'event_feed', 'event_id', event_id FROM event_feed
    UNION ALL SELECT 'listing_extracts', 'listing_id', listing_id FROM newest_extract
    UNION ALL SELECT 'transactions', 'listing_id', listing_id FROM newest_sales
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

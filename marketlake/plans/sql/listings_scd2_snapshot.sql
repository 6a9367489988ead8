-- A stay is a run of consecutive extracts that hold a listing. In it, each new highest updated_at opens a row.
WITH sightings AS (
    SELECT *, extract_no - row_number() OVER (PARTITION BY listing_id ORDER BY extract_no) AS stay
    FROM (SELECT DISTINCT * FROM typed_extract_rows) JOIN numbered_extracts USING (extracted_at)
), stays AS (
    SELECT listing_id, stay, extracted_at AS gone_at,
           lag(extracted_at) OVER (PARTITION BY listing_id ORDER BY stay) AS last_gone_at
    FROM (SELECT listing_id, stay, max(extract_no) + 1 AS extract_no FROM sightings GROUP BY listing_id, stay)
    LEFT JOIN numbered_extracts USING (extract_no)
), opened AS (
    SELECT *, greatest(updated_at, last_gone_at) AS valid_from
    FROM sightings this JOIN stays USING (listing_id, stay)
    WHERE NOT EXISTS (
        SELECT 1 FROM sightings earlier
        WHERE earlier.listing_id = this.listing_id AND earlier.stay = this.stay
          AND earlier.extract_no < this.extract_no AND earlier.updated_at >= this.updated_at
    )
)
SELECT * EXCLUDE (extract_no, stay, gone_at, last_gone_at),
       coalesce(lead(valid_from) OVER (PARTITION BY listing_id, stay ORDER BY extract_no), gone_at) AS valid_to
FROM opened

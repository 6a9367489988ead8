WITH durations AS (
    SELECT category, count(*) AS ended, count(*) FILTER (status = 'sold') AS sold,
           greatest(0, date_sub('hour', created_at, if(status IN ('sold', 'removed'), updated_at, horizon)) // 24) AS days_listed
    FROM newest_listings, (SELECT max(updated_at::TIMESTAMP) AS horizon FROM listing_feed)
    GROUP BY ALL
), steps AS (
    SELECT category, days_listed,
           (SELECT sum(ended) FROM durations longer
            WHERE longer.category IS NOT DISTINCT FROM this.category AND longer.days_listed >= this.days_listed)::BIGINT AS at_risk,
           sold
    FROM durations this
)
SELECT *,
       (SELECT product(1 - earlier.sold / earlier.at_risk) FROM steps earlier
        WHERE earlier.category IS NOT DISTINCT FROM this.category AND earlier.days_listed <= this.days_listed) AS unsold_share
FROM steps this

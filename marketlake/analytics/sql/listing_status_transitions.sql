SELECT this.status AS from_status, later.status AS to_status, count(*) AS transitions,
       count(DISTINCT this.listing_id) AS listings, avg(epoch(later.updated_at) - epoch(this.updated_at)) / 3600 AS avg_hours
FROM listing_versions this
ASOF JOIN listing_versions later ON this.listing_id = later.listing_id AND this.updated_at < later.updated_at
GROUP BY ALL

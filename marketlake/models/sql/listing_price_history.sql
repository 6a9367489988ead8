SELECT this.listing_id, this.price_eur, this.status, this.updated_at AS valid_from, later.updated_at AS valid_to
FROM listing_versions this
ASOF LEFT JOIN listing_versions later ON this.listing_id = later.listing_id AND this.updated_at < later.updated_at

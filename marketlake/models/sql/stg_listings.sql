SELECT * FROM listing_versions

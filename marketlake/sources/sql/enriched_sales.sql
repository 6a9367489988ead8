SELECT sale.* EXCLUDE (created_at, load_id), sale.created_at AS sold_at, sale.created_at::DATE AS sold_date,
       category, subcategory, brand, city, date_sub('hour', listing.created_at, sale.created_at) AS hours_to_sell
FROM newest_sales sale LEFT JOIN newest_listings listing ON sale.listing_id = listing.listing_id

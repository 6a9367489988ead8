SELECT * RENAME (price_eur AS current_price_eur),
       date_sub('hour', created_at, updated_at) AS hours_on_market, status = 'sold' AS is_sold
FROM newest_listings

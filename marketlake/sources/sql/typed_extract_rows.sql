SELECT listing_id, seller_id, title, category, subcategory, brand, condition,
       price_eur::DECIMAL(10, 2) AS price_eur, city, status,
       created_at::TIMESTAMP AS created_at, updated_at::TIMESTAMP AS updated_at,
       make_timestamp(epoch_us(extracted_at)) AS extracted_at
FROM listing_extracts

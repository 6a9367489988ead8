SELECT user_id, username, city, province, kyc_verified, created_at AS registered_at,
       (SELECT count(*) FROM newest_listings WHERE seller_id = user_id) AS lifetime_listings,
       (SELECT count(*) FROM newest_sales WHERE seller_id = user_id) AS lifetime_sales
FROM newest_users

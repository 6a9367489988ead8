SELECT as_of,
       (SELECT count(*) FROM newest_listings WHERE created_at <= as_of) AS listings_created,
       (SELECT count(*) FROM newest_users WHERE created_at <= as_of) AS users_created
FROM generate_series(TIMESTAMP '2026-08-15', TIMESTAMP '2026-10-03', INTERVAL 1 DAY) days (as_of)

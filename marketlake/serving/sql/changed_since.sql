SELECT * FROM newest_listings WHERE updated_at > TIMESTAMP '2026-09-26 12:00:00'

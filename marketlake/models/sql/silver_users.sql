SELECT * EXCLUDE (updated_at, load_id) FROM newest_users

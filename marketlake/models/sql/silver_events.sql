SELECT * EXCLUDE (load_id) FROM newest_events

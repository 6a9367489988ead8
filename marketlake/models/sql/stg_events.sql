SELECT * FROM newest_events

SELECT * FROM newest_listings

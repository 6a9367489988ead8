SELECT * FROM newest_extract

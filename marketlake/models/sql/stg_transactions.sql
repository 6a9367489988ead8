SELECT * FROM newest_sales

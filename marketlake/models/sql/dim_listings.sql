SELECT * FROM described_listings

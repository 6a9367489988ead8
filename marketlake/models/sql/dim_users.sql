SELECT * FROM described_users

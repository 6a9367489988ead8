SELECT * FROM audited_polls

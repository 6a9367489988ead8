"""The silver views and the gold star schema."""

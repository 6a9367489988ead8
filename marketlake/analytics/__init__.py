"""Listing, engagement and sales analytics not covered by the dashboard."""

"""Extracts for downstream consumers: change sets, point-in-time snapshots and cursor-based pagination."""

"""Semantic layer of dimensions and measures over the gold tables, and the dashboard built on it."""

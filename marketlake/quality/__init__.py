"""Data quality assertions, freshness checks and reconciliations."""

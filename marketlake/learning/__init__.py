"""Price, sale-probability and recommendation models."""

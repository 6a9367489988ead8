"""Structured Streaming jobs that incrementally maintain tables equivalent to their batch models."""

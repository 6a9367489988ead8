"""Bronze ingestion of landed pages, and feed delivery reports."""

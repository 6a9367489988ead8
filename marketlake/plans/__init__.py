"""Jobs that keep a persisted warehouse up to date: build, refresh, merge and release gate."""

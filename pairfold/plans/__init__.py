"""End-to-end jobs, from input data to persisted results."""

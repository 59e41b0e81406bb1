"""Event feed extraction, deduplication, validation and profiling."""

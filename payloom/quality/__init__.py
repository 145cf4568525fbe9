"""Data quality monitoring for feeds and stored events: gaps, schema drift, latency, duplicates and rule violations."""

"""Data sinks: event tables, dead letters, exports and keyed tables with upsert support."""

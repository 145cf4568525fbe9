"""Data sources: feed definitions, CSV deliveries and Parquet tables."""

"""Convert feed lines, delivered files, records and messages into validated canonical events.

All transformations are stateless, shuffle-free projections that work on both batch and streaming DataFrames.
"""

"""Continuous ingestion and live tables, on Structured Streaming.

No job here sets a watermark: payments land weeks late and must still count. Each job keeps its
checkpoint in its output folder and writes each batch under the batch's name, so results do not
depend on batch boundaries, arrival order or restarts.
"""

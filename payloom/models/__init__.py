"""Models trained on payment events.

Events are aggregated in Spark first, so iterative fitting never rescans the event table.
"""

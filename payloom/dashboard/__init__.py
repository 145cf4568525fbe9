"""Payments dashboard queries over the event table: filters, metrics, previews, exports and ad-hoc SQL."""

"""Analytics over stored payment events.

No exchange rates are applied, so sums that are not grouped by currency mix unconverted amounts.
Unless documented otherwise, functions count every row, including duplicate and reloaded rows.
"""

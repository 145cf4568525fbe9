"""Dashboard event filters that support Parquet predicate pushdown."""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.times import utc_day_start

# Maps each dimension column to the filter field that holds its allowed values.
DIMENSIONS = {
    "source_system": "source_systems",
    "payment_type": "payment_types",
    "status": "statuses",
    "currency": "currencies",
}


@dataclass(frozen=True)
class EventFilter:
    """Event filter conditions, combined with AND. Bounds are inclusive and dates are in UTC.

    None matches everything and an empty list matches nothing. ``date_from`` without ``date_to`` selects
    that single day, as in a date picker after its first click.
    """

    source_systems: Collection[str] | None = None
    payment_types: Collection[str] | None = None
    statuses: Collection[str] | None = None
    currencies: Collection[str] | None = None
    date_from: date | None = None
    date_to: date | None = None
    amount_min: Decimal | None = None
    amount_max: Decimal | None = None

    def apply(self, events: DataFrame) -> DataFrame:
        """Return the matching events, pruning partitions if the table is partitioned by ``event_date``."""
        conditions = [
            F.col(column).isin(*values)
            for column, field in DIMENSIONS.items()
            if (values := getattr(self, field)) is not None
        ]
        start_date = self.date_from
        end_date = self.date_to or self.date_from
        if start_date:
            conditions.append(F.col("event_timestamp") >= utc_day_start(start_date))
        if end_date:
            conditions.append(
                F.col("event_timestamp") < utc_day_start(end_date, days_later=1)
            )
        if "event_date" in events.columns:
            conditions += _build_range_conditions("event_date", start_date, end_date)
        conditions += _build_range_conditions(
            "amount", self.amount_min, self.amount_max
        )
        return (
            events.filter(reduce(operator.and_, conditions)) if conditions else events
        )


def _build_range_conditions(
    column: str, low: date | Decimal | None, high: date | Decimal | None
) -> list[Column]:
    bounds = ((operator.ge, low), (operator.le, high))
    return [
        compare(F.col(column), bound) for compare, bound in bounds if bound is not None
    ]

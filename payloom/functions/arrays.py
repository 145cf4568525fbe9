"""Array expressions: large array literals, binary search, and single-evaluation let bindings."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from ``values``, passed to Spark as a single literal regardless of length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def bisect_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` by binary search in an ascending array of at most ``max_size`` elements."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = array_literal(
        [2**power for power in reversed(range(max_size.bit_length()))], "int"
    )
    return F.aggregate(steps, F.lit(0), advance)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)

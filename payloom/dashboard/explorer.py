"""Event exploration: the serving view, filter facets, previews and ad-hoc SQL."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from payloom.dashboard.filters import DIMENSIONS
from payloom.functions.text import named
from payloom.functions.times import utc_date

PREVIEW_ROWS = 100

# Default preview columns.
PREVIEW_COLUMNS = (
    "event_id",
    "source_system",
    "customer_id",
    "amt",
    "currency",
    "status",
    "payment_type",
    "event_date",
)

# The mean is rounded from the exact sum; round(avg(amount), 2) would round twice.
DEFAULT_STATEMENT = """
SELECT payment_type,
       count(*) AS cnt,
       sign(sum(amount)) * ((abs(sum(amount)) * 200 + count(*)) DIV (2 * count(*))) / 100 AS avg_amt
FROM {view}
GROUP BY payment_type
ORDER BY cnt DESC, payment_type
"""


def build_serving_view(events: DataFrame) -> DataFrame:
    """Add ``event_date`` (the UTC date) and ``amt`` (the amount as a double) to the events.

    An existing ``event_date`` column is reused to preserve partition pruning.
    """
    event_date = (
        F.col("event_date")
        if "event_date" in events.columns
        else utc_date("event_timestamp")
    )
    return events.withColumns(
        {"event_date": event_date, "amt": F.col("amount").cast("double")}
    )


def get_facet_values(events: DataFrame) -> DataFrame:
    """Return the distinct values of each filter dimension in a single scan."""
    combinations = events.select(*DIMENSIONS).distinct()
    return combinations.unpivot([], None, "dimension", "value").distinct()


def facet_bounds(events: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum date and amount, all null for empty input."""
    return events.agg(
        utc_date(F.min("event_timestamp")).alias("min_date"),
        utc_date(F.max("event_timestamp")).alias("max_date"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
    )


def preview(
    events: DataFrame,
    columns: Sequence[str] = PREVIEW_COLUMNS,
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the earliest ``count`` events with the given serving view columns."""
    return (
        build_serving_view(events)
        .orderBy("event_timestamp", "event_id")
        .select(*map(named, columns))
        .limit(count)
    )


@dataclass(frozen=True)
class ResultPage:
    """The first page of a query result and whether more rows exist, or an error message."""

    columns: list[str] = field(default_factory=list)
    rows: list[Row] = field(default_factory=list)
    has_more: bool = False
    error: str | None = None


class SqlConsole:
    """Runs Spark SQL on the unfiltered serving view, registered as the temporary view ``view``.

    Statements run with the session's full privileges, so this is for trusted users only.
    """

    def __init__(self, events: DataFrame, view: str = "payments") -> None:
        build_serving_view(events).createOrReplaceTempView(view)
        self.view = view
        self._spark = events.sparkSession

    def query(self, statement: str | None = None) -> DataFrame:
        """Return the full result of ``statement``, defaulting to the count and mean amount per payment type."""
        return self._spark.sql(
            DEFAULT_STATEMENT.format(view=self.view) if statement is None else statement
        )

    def show(self, statement: str | None = None, page_size: int = 100) -> ResultPage:
        """Return the first page of results. A failed query returns its error and leaves the console usable."""
        try:
            result = self.query(statement)
            rows = result.take(page_size + 1)
        except PySparkException as error:
            return ResultPage(error=str(error))
        except Py4JJavaError as error:
            return ResultPage(error=error.java_exception.toString())
        return ResultPage(
            result.columns, rows[:page_size], has_more=len(rows) > page_size
        )

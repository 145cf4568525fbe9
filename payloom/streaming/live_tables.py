"""Tables maintained incrementally by streaming aggregations.

Spark's state store holds the running totals, and rows are partially aggregated within each task before the
shuffle. Each batch upserts only the groups that it changed, so its cost scales with the batch size rather than
the full history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.analytics.selections import completed
from payloom.functions.amounts import money_sum
from payloom.functions.text import is_non_empty
from payloom.functions.times import utc_date
from payloom.ingest import feeds
from payloom.ingest.contracts import is_valid
from payloom.operators.latest import ARRIVAL_ORDER, latest_per_key
from payloom.schema import PAYMENT_KEY, PAYMENT_TYPES
from payloom.sinks.keyed_table import KeyedTable
from payloom.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class LiveTable:
    """A streaming ``aggregate`` materialized as a table with one row per combination of ``keys``."""

    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]

    def start(
        self, stream: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that aggregates ``stream`` and upserts the results into the table at ``path``."""
        table = KeyedTable(stream.sparkSession, path, self.keys)
        return start_foreach_batch(
            self.aggregate(stream), table.upsert, path, interval, output_mode="update"
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of the last completed batch."""
        return KeyedTable(spark, path, self.keys).read()


def _daily_volume(lines: DataFrame) -> DataFrame:
    daily_groups = feeds.get_valid_events(lines).groupBy(
        utc_date("event_timestamp").alias("payment_date"), "payment_type", "currency"
    )
    return daily_groups.agg(
        F.count("*").alias("txn_count"), money_sum().alias("total_amount")
    )


def _failure_rate_windows(events: DataFrame) -> DataFrame:
    total, failed = F.col("total"), F.col("failed")
    return (
        events.groupBy(
            "source_system", F.window("event_timestamp", "1 hour", "15 minutes")
        )
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .select(
            "source_system",
            F.col("window.start").alias("window_start"),
            total,
            failed,
            (failed * 100 / total).alias("failure_rate_pct"),
            ((failed >= 3) & (failed * 2 >= total)).alias("alert"),
        )
    )


def _latest_status(lines: DataFrame) -> DataFrame:
    events = feeds.get_valid_events(lines).filter(is_non_empty("source_event_id"))
    return latest_per_key(
        events.select(
            *PAYMENT_KEY, "customer_id", "amount", "currency", "status", *ARRIVAL_ORDER
        ),
        PAYMENT_KEY,
        ARRIVAL_ORDER,
        first_landed_at=F.min("landed_at"),
        last_landed_at=F.max("landed_at"),
        row_count=F.count("*"),
        was_pending=F.bool_or(F.col("status") == "pending"),
    ).drop(*ARRIVAL_ORDER)


def _dead_letter_alerts(lines: DataFrame) -> DataFrame:
    total, errors = F.col("total"), F.col("errors")
    error_sort_keys = [
        F.struct(
            F.negative(F.count_if(F.find_in_set(code, "error_codes") > 0)),
            code.alias("code"),
        )
        for code in map(F.lit, feeds.FEED_ERROR_CODES)
    ]
    return (
        feeds.validate_lines(lines)
        .groupBy("source_system", F.window("landed_at", "1 hour"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(~is_valid()).alias("errors"),
            F.least(*error_sort_keys).alias("top"),
        )
        .select(
            "source_system",
            F.col("window.start").alias("hour_start"),
            total,
            errors,
            F.when(errors > 0, F.col("top.code")).alias("top_error_code"),
            ((errors >= 5) & (errors * 5 >= total)).alias("alert"),
        )
    )


def _cross_product_customers(events: DataFrame) -> DataFrame:
    product = F.col("payment_type")
    product_conditions = [
        *(product == name for name in PAYMENT_TYPES),
        ~product.isin(*PAYMENT_TYPES),
    ]
    first_use_times = F.array(
        *(
            F.min(F.when(condition, F.col("event_timestamp")))
            for condition in product_conditions
        )
    )
    return (
        completed(events)
        .groupBy("customer_id")
        .agg(
            F.size(F.collect_set(product)).cast("long").alias("product_count"),
            F.count("*").alias("total_txns"),
            money_sum().alias("total_spend"),
            F.array_sort(first_use_times)[1].alias("qualified_at"),
        )
        .filter(F.col("product_count") > 1)
    )


# From aligned feed lines: transaction count and total amount per day, payment type and currency.
DAILY_VOLUME = LiveTable(("payment_date", "payment_type", "currency"), _daily_volume)

# From events: failure rate per source over one-hour windows that slide every 15 minutes. Alerts when
# there are at least three failures and the failure rate is at least 50%.
FAILURE_RATE_WINDOWS = LiveTable(
    ("source_system", "window_start"), _failure_rate_windows
)

# From aligned feed lines: each payment's latest values, first and last arrival times, and row count.
LATEST_STATUS = LiveTable(PAYMENT_KEY, _latest_status)

# From aligned feed lines: rejected lines per feed and arrival hour. Alerts when there are at
# least five rejections and the rejection rate is at least 20%.
DEAD_LETTER_ALERTS = LiveTable(("source_system", "hour_start"), _dead_letter_alerts)

# From events: customers with completed payments in multiple products, and when they first used a second one.
CROSS_PRODUCT_CUSTOMERS = LiveTable(("customer_id",), _cross_product_customers)

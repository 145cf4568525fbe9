"""An incrementally maintained daily volume summary that applies new loads without reprocessing earlier events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    TimestampType,
)

from payloom.functions.times import utc_date
from payloom.operators.projection import union_all
from payloom.schema import STORED_EVENT, TEXT, make_schema
from payloom.sinks.keyed_table import KeyedTable
from payloom.sources.tables import list_files, read_files, require_events
from payloom.workspace import materialize, release

_GROUP_KEYS = ["payment_date", "payment_type", "currency"]
_PARTIAL_AGGREGATE_KEYS = ["file", "load_date", *_GROUP_KEYS]
_SUMMARY_SCHEMA = make_schema(
    file=TEXT,
    load_date=DateType(),
    payment_date=DateType(),
    payment_type=TEXT,
    currency=TEXT,
    txn_count=LongType(),
    total_amount=DecimalType(38, 4),
    last_loaded_at=TimestampType(),
    ends_file=BooleanType(),
)


class VolumeSummary:
    """Transaction count and exact total per day, payment type and currency for an event table or snapshot.

    Partial aggregates record each file's contribution to each total per load date, and are committed atomically
    with the totals. Each load is therefore counted exactly once, regardless of arrival order or load timestamp.
    When a file is replaced, for example by a date range reload, its partial aggregates are retracted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, path, _PARTIAL_AGGREGATE_KEYS)

    def start(self, events_path: str, loaded_before: date) -> None:
        """Initialize the summary in one upsert from events loaded before a UTC date. No-op if it already exists."""
        if self._table.latest_version() is None:
            changes = self._changed_shares(events_path)
            self._apply(changes.filter(F.col("load_date") < loaded_before))
            release(changes)

    def refresh(self, events_path: str) -> int:
        """Apply changes one UTC load date at a time and return the number of dates processed."""
        changes = self._changed_shares(events_path)
        load_epoch_day = F.unix_date("load_date")
        epoch_days = sorted(
            epoch_day
            for (epoch_day,) in changes.select(load_epoch_day).distinct().collect()
        )
        for epoch_day in epoch_days:
            self._apply(changes.filter(load_epoch_day == epoch_day))
        release(changes)
        return len(epoch_days)

    def read(self) -> DataFrame:
        """Return the summary, including each group's latest ``loaded_at``."""
        totals = self._table.read().filter(F.isnull("file") & (F.col("txn_count") > 0))
        return totals.select(
            *_GROUP_KEYS,
            "txn_count",
            F.col("total_amount").cast("double"),
            "last_loaded_at"
        )

    def _shares(self) -> DataFrame:
        return self._table.read(schema=_SUMMARY_SCHEMA).filter(
            F.isnotnull("file") & (F.col("txn_count") > 0)
        )

    def _changed_shares(self, events_path: str) -> DataFrame:
        """Return new partial aggregates, plus zeroed ones for deleted files. Fully processed files are skipped."""
        require_events(self._spark, events_path)
        current_files = list_files(self._spark, events_path)
        applied = self._shares()
        pending_files = current_files.join(applied.filter("ends_file"), "file", "anti")
        events = read_files(
            self._spark, [row.path for row in pending_files.collect()], STORED_EVENT
        )
        is_last_load_date = F.col("load_date") == F.max("load_date").over(
            Window.partitionBy("file")
        )
        partials = _merge_partial_aggregates(
            _to_partial_aggregates(events), _PARTIAL_AGGREGATE_KEYS
        ).withColumn("ends_file", is_last_load_date)
        zeroed_metrics = {
            "txn_count": F.lit(0),
            "total_amount": F.lit(0),
            "last_loaded_at": F.lit(None),
        }
        retractions = applied.join(current_files, "file", "anti").withColumns(
            zeroed_metrics
        )
        return materialize(
            partials.join(applied, _PARTIAL_AGGREGATE_KEYS, "anti").unionByName(
                retractions
            ),
            "shares",
        )

    def _apply(self, changes: DataFrame) -> None:
        unchanged = (
            self._shares()
            .join(changes, _GROUP_KEYS, "semi")
            .join(changes, _PARTIAL_AGGREGATE_KEYS, "anti")
        )
        totals = _merge_partial_aggregates(unchanged.unionByName(changes), _GROUP_KEYS)
        self._table.upsert(union_all([changes, totals]), self._table.next_version())


def _to_partial_aggregates(events: DataFrame) -> DataFrame:
    return events.select(
        "file",
        utc_date("loaded_at").alias("load_date"),
        utc_date("event_timestamp").alias("payment_date"),
        "payment_type",
        "currency",
        F.lit(1).alias("txn_count"),
        F.col("amount").alias("total_amount"),
        F.col("loaded_at").alias("last_loaded_at"),
    )


def _merge_partial_aggregates(partials: DataFrame, keys: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").cast("decimal(38,4)").alias("total_amount"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )

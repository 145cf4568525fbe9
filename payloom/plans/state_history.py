"""SCD Type 2 history of payment states, with validity intervals for point-in-time queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import is_non_empty
from payloom.ingest import feeds
from payloom.operators.latest import latest_per_key
from payloom.operators.running import (
    HOT_KEY_MIN_ROWS,
    RunningAggregate,
    detect_hot_keys,
    with_running_aggregates,
)
from payloom.schema import PAYMENT_KEY
from payloom.sinks.keyed_table import KeyedTable
from payloom.workspace import materialize, working_tables

_OBSERVATION_KEY = [*PAYMENT_KEY, "valid_from"]
_TRACKED_COLUMNS = ["status", "amount", "currency"]


class StateHistory:
    """Payment history that starts a new version whenever the status, amount or currency changes.

    Unchanged observations are also stored, without a version number, because a late-arriving observation may
    precede them. Loads are therefore idempotent and order-independent, and rewrite only the affected payments.
    """

    def __init__(
        self, spark: SparkSession, path: str, crowded_rows: int = HOT_KEY_MIN_ROWS
    ) -> None:
        self._table = KeyedTable(spark, path, _OBSERVATION_KEY)
        self._crowded_rows = crowded_rows

    def add_events(self, events: DataFrame) -> None:
        """Add stored events, effective from ``loaded_at``. The greatest event ID breaks timestamp ties."""
        self._add(
            events,
            "loaded_at",
            F.struct(F.lit(None).cast("long").alias("row_id"), "event_id"),
        )

    def add_lines(self, lines: DataFrame) -> None:
        """Add valid feed lines, effective from ``landed_at``.

        On timestamp ties, the line with the highest ``row_id`` takes precedence, including over stored events.
        """
        self._add(
            feeds.get_valid_events(lines),
            "landed_at",
            F.struct("row_id", F.lit("").alias("event_id")),
        )

    def versions(self) -> DataFrame:
        """Return one row per version, valid over ``[valid_from, valid_to)``. The latest has a null ``valid_to``."""
        version_rows = self._table.read().filter(F.isnotnull("version_no"))
        return version_rows.select(
            *PAYMENT_KEY,
            "version_no",
            "customer_id",
            *_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
        )

    def as_of(self, time: datetime) -> DataFrame:
        """Return the version of each payment that was current at ``time``."""
        return self.versions().filter(
            (F.col("valid_from") <= time)
            & ~(F.col("valid_to") <= time).eqNullSafe(True)
        )

    def _add(self, df: DataFrame, timestamp_column: str, precedence: Column) -> None:
        with working_tables():
            keyed_rows = df.filter(is_non_empty("source_event_id")).withColumn(
                "valid_from", F.col(timestamp_column)
            )
            updates = keyed_rows.select(
                *_OBSERVATION_KEY,
                "customer_id",
                *_TRACKED_COLUMNS,
                precedence.alias("precedence"),
            )
            if self._table.latest_version() is not None:
                updates = materialize(updates, "sightings")
                updates = updates.union(
                    self._table.read()
                    .join(updates, list(PAYMENT_KEY), "semi")
                    .select(*updates.columns)
                )
            observations = materialize(
                latest_per_key(updates, _OBSERVATION_KEY, ["precedence"]), "sightings"
            )
            self._table.upsert(
                self._with_versions(observations), self._table.next_version()
            )

    def _with_versions(self, observations: DataFrame) -> DataFrame:
        hot_keys = detect_hot_keys(observations, PAYMENT_KEY, self._crowded_rows)
        valid_from = F.col("valid_from")

        def apply_window(
            df: DataFrame, order_by: Column, **aggregates: RunningAggregate
        ) -> DataFrame:
            return with_running_aggregates(
                df, PAYMENT_KEY, [order_by], aggregates, hot_keys
            )

        state = F.struct(*_TRACKED_COLUMNS)
        is_new_version = ~state.eqNullSafe(F.col("previous.state"))
        with_previous = apply_window(
            observations,
            valid_from,
            previous=RunningAggregate(
                F.max, F.struct(valid_from, state.alias("state"))
            ),
        )
        with_version_count = apply_window(
            with_previous,
            valid_from,
            earlier_versions=RunningAggregate(F.sum, is_new_version.cast("int")),
        )
        with_next_start = apply_window(
            with_version_count,
            valid_from.desc(),
            next_opening=RunningAggregate(F.min, F.when(is_new_version, valid_from)),
        )
        return with_next_start.select(
            *observations.columns,
            F.when(is_new_version, F.coalesce("earlier_versions", F.lit(0)) + 1)
            .cast("int")
            .alias("version_no"),
            F.when(is_new_version, F.col("next_opening")).alias("valid_to"),
        )

"""A current-state table with one row per payment, maintained by upserts from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import is_non_empty
from payloom.ingest import feeds
from payloom.ingest.contracts import split_valid_rejected
from payloom.operators.latest import ARRIVAL_ORDER, current_payments
from payloom.plans.load import Destination, with_load_columns
from payloom.schema import PAYMENT_KEY, STORED_EVENT, drop_fields
from payloom.sinks.dead_letters import as_dead_letters, write_dead_letters
from payloom.sinks.keyed_table import KeyedTable
from payloom.sinks.output import write_table
from payloom.workspace import materialize, run_concurrently, working_tables

_COLUMNS = drop_fields(STORED_EVENT, "loaded_at").names


class CurrentPayments:
    """The current state of each payment. Merges are atomic and write only the affected payments."""

    def __init__(self, spark: SparkSession, destination: Destination) -> None:
        self._spark = spark
        self._destination = destination
        self._table = KeyedTable(spark, destination.table, PAYMENT_KEY)

    def start(self, history: DataFrame) -> None:
        """Initialize the table with each payment's latest stored event, unless it already exists.

        Events without a source ID cannot be matched and are written to ``unidentified_events``.
        """
        if self._table.latest_version() is not None:
            return
        write_table(
            history.filter(~is_non_empty("source_event_id")),
            self._destination.path("unidentified_events"),
        )
        payments = current_payments(history, _COLUMNS)
        self._table.upsert(
            payments.withColumns({"action": F.lit("kept"), "merge_no": F.lit(0)}),
            version=0,
        )

    @working_tables()
    def merge(self, lines: DataFrame) -> None:
        """Upsert each payment's latest valid line. Rejected lines and those without a source ID become dead letters."""
        missing_id_error = F.when(
            ~is_non_empty("source_event_id"), "missing:source_event_id"
        )
        error_codes = F.concat_ws(
            ",", missing_id_error, F.nullif("error_codes", F.lit(""))
        )
        valid, rejected = split_valid_rejected(
            with_load_columns(
                feeds.validate_lines(lines).withColumn("error_codes", error_codes)
            )
        )

        changes, _ = run_concurrently(
            self._spark,
            lambda: materialize(
                current_payments(valid, _COLUMNS, ARRIVAL_ORDER), "changes"
            ),
            lambda: write_dead_letters(
                as_dead_letters(rejected), self._destination.letters_of("merge")
            ),
        )

        # Materialized changes have a known size, so the table's keys are shuffled only for large change sets.
        join_keys = list(PAYMENT_KEY)
        merge_no = (self._table.latest_version() or 0) + 1
        existing = self._table.read(schema=STORED_EVENT).select(
            *join_keys, F.lit("updated").alias("action")
        )
        upserts = changes.join(
            existing.join(changes, join_keys, "semi"), join_keys, "left"
        ).fillna({"action": "inserted"})
        self._table.upsert(upserts.withColumn("merge_no", F.lit(merge_no)), merge_no)

    def read(self) -> DataFrame:
        """Return every payment with its ``action`` in the latest merge: inserted, updated or kept."""
        in_latest_merge = F.col("merge_no") == self._table.latest_version()
        action = F.when(in_latest_merge, F.col("action")).otherwise("kept")
        return self._table.read().select(*_COLUMNS, action.alias("action"))

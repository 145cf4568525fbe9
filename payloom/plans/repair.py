"""Event table repair: backfills, dead-letter replay and reconciliation."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.amounts import money_sum
from payloom.functions.text import recode
from payloom.ingest import feeds
from payloom.ingest.contracts import is_valid, split_valid_rejected
from payloom.operators.latest import ARRIVAL_ORDER, LOAD_ORDER, current_payments
from payloom.operators.projection import with_columns_evaluated_once
from payloom.plans.load import (
    DELIVERY_DATE_COLUMN,
    Destination,
    to_stored_events,
    with_delivery_date,
    with_load_time,
)
from payloom.schema import PAYMENT_KEY, STORED_EVENT
from payloom.sinks.dead_letters import (
    as_dead_letters,
    origin_columns,
    write_dead_letters,
)
from payloom.sinks.event_table import (
    append_missing,
    read_event_table,
    overwrite_date_range,
)
from payloom.sinks.output import overwrite_writer
from payloom.sources.feeds import FEEDS, Feed
from payloom.workspace import materialize, run_concurrently


def reload_days(
    lines: DataFrame, destination: Destination, start_date: date, end_date: date
) -> None:
    """Backfill an inclusive range of event dates from aligned feed lines to pick up late-arriving events."""
    spark = lines.sparkSession
    has_delivery_date = (
        DELIVERY_DATE_COLUMN in read_event_table(spark, destination.table).columns
    )
    events = (
        to_stored_events(with_delivery_date(lines), DELIVERY_DATE_COLUMN)
        if has_delivery_date
        else to_stored_events(lines)
    )
    overwrite_date_range(events, destination.table, start_date, end_date)
    destination.export(spark)


def replay(dead_letters: DataFrame, destination: Destination) -> DataFrame:
    """Normalize status and currency in feed dead letters and revalidate them.

    Rows that now pass are appended to the table, unless an earlier replay loaded them. The rest go to
    ``unrecovered`` with their new error codes; ``dead_letters`` is not modified. Returns every dead letter with
    its ``old_error_codes`` and ``new_error_codes``, a ``recovered`` flag, and the normalized values.
    """
    spark = dead_letters.sparkSession
    lineage_columns = origin_columns(dead_letters)
    parsed = with_columns_evaluated_once(
        dead_letters, cells=F.from_json("record", "map<string,string>")
    ).withColumns(
        {
            "old_error_codes": F.col("error_codes"),
            "ragged": F.col("error_codes") == "ragged_row",
        }
    )
    passthrough_columns = [*lineage_columns, "old_error_codes", "record"]
    lines = feeds.align_mixed_feeds(
        parsed,
        lambda _, name: F.col("cells")[name],
        keep=[*passthrough_columns, "ragged"],
    )
    validated = with_load_time(
        feeds.validate_lines(_normalize_status_and_currency(feeds.with_event_id(lines)))
    )
    results = materialize(
        validated.select(*passthrough_columns, "error_codes", *STORED_EVENT.names),
        "replay",
    )

    recovered, unrecovered = split_valid_rejected(results)
    append_missing(recovered.select(*STORED_EVENT.names), destination.table, "replay")
    run_concurrently(
        spark,
        lambda: destination.export(spark),
        lambda: write_dead_letters(
            as_dead_letters(unrecovered), destination.path("unrecovered")
        ),
    )
    return results.select(
        "source_system",
        *lineage_columns,
        "old_error_codes",
        F.col("error_codes").alias("new_error_codes"),
        is_valid().alias("recovered"),
        *(
            F.when(is_valid(), F.col(name)).alias(name)
            for name in ("status", "currency")
        ),
    )


def _normalize_status_and_currency(lines: DataFrame) -> DataFrame:
    """Trim status and currency, and map the status to its feed's canonical spelling, ignoring ASCII case."""
    status, currency = (
        F.btrim(name, F.lit(" \t\r\n")) for name in ("raw_status", "raw_currency")
    )
    lowercase_status = F.translate(
        status, string.ascii_uppercase, string.ascii_lowercase
    )

    def canonicalize_status(feed: Feed) -> Column:
        return recode(
            lowercase_status, {value.lower(): value for value in feed.statuses}
        )

    normalized_status = F.coalesce(
        feeds.switch_on_feed({feed: canonicalize_status(feed) for feed in FEEDS}),
        status,
    )
    return with_columns_evaluated_once(
        lines, raw_status=normalized_status, raw_currency=currency
    )


def compare_payments(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join each payment's latest ``feed`` and ``stored`` values and classify the ``outcome``."""
    value_columns = ["amount", "currency", "status"]

    def get_latest_values(
        events: DataFrame, order_by: tuple[str, ...], alias: str
    ) -> DataFrame:
        return current_payments(events, value_columns, order_by).select(
            *PAYMENT_KEY, F.struct(*value_columns).alias(alias)
        )

    def differs(column: str) -> Column:
        return F.col(f"feed.{column}") != F.col(f"stored.{column}")

    outcome = (
        F.when(F.isnull("stored"), "feed_only")
        .when(F.isnull("feed"), "store_only")
        .when(differs("amount") | differs("currency"), "money_differs")
        .when(differs("status"), "status_differs")
        .otherwise("same")
    )
    feed = get_latest_values(feeds.get_valid_events(lines), ARRIVAL_ORDER, "feed")
    stored = get_latest_values(history, LOAD_ORDER, "stored")
    return feed.join(stored, list(PAYMENT_KEY), "full").withColumn("outcome", outcome)


def reconcile(history: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the payment comparison to ``path``, partitioned by outcome, and return its totals."""
    comparison = compare_payments(history, lines)
    overwrite_writer(comparison, path).partitionBy("outcome").format("parquet").save()
    written = history.sparkSession.read.schema(comparison.schema).parquet(path)
    currency = F.coalesce("feed.currency", "stored.currency").alias("currency")
    return written.groupBy("source_system", "outcome", currency).agg(
        F.count("*").alias("payment_count"),
        money_sum("feed.amount").alias("feed_amount"),
        money_sum("stored.amount").alias("stored_amount"),
    )

"""Data quality reports for feeds and submitted records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.amounts import exact_sum
from payloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    micros_to_units,
)
from payloom.ingest.contracts import is_valid
from payloom.ingest.landed_files import inspect_headers
from payloom.operators.percentiles import exact_percentiles
from payloom.operators.projection import union_all
from payloom.sources.feeds import FEEDS, Feed
from payloom.workspace import materialize


def column_profile(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each raw feed column for blanks, padding, cardinality, maximum length and most frequent value.

    Each feed is scanned once. Map-side aggregation counts equal values before the shuffle, so a
    dominant value does not cause skew.
    """
    group_keys = ["source_system", "column_name"]
    cells = union_all(_unpivot_feed(df, feed) for feed, df in feed_dfs.items())
    value_counts = cells.groupBy(
        *group_keys, F.nullif("value", F.lit("")).alias("value")
    ).agg(F.sum("cells").alias("cells"))

    value, count = F.col("value"), F.col("cells")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct(F.negative(count).alias("rarity"), value))
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("row_count"),
        exact_sum(F.when(value.isNull(), count)).alias("blank_count"),
        exact_sum(F.when(value.startswith(" ") | value.endswith(" "), count)).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.coalesce(F.max(F.length(value)), F.lit(0)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(F.negative(most_frequent["rarity"]), F.lit(0)).alias("top_count"),
    )


def _unpivot_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per cell. A zero-weight placeholder row keeps an empty feed's columns in the output."""
    placeholder = df.sparkSession.range(1, numPartitions=1).toDF("cells")
    weighted = union_all(
        [df.select(*feed.columns, F.lit(1).alias("cells")), placeholder]
    )
    cells = weighted.unpivot("cells", list(feed.columns), "column_name", "value")
    return cells.withColumn("source_system", F.lit(feed.source_system))


def schema_drift(files: DataFrame) -> DataFrame:
    """Report added and missing columns per feed, with file counts and first and last arrival times."""
    changes = F.create_map(
        F.lit("added"), "added_columns", F.lit("missing"), "missing_columns"
    )
    return (
        inspect_headers(files)
        .select(
            "source_system", "landed_at", F.explode(changes).alias("change", "names")
        )
        .withColumn("column_name", F.explode("names"))
        .groupBy("source_system", "column_name", "change")
        .agg(
            F.count("*").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def lateness(events: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Compute exact percentiles of event-to-arrival delay, in seconds, per feed and delivery date."""
    group_keys = ["source_system", "delivery_date"]
    delays = events.select(
        "source_system",
        utc_date("landed_at").alias("delivery_date"),
        micros_to_units(
            micros_between("event_timestamp", "landed_at"), MICROS_PER_SECOND
        ).alias("delay"),
    )
    summary = exact_percentiles(
        delays,
        group_keys,
        "delay",
        {"median_delay": 50, "p95_delay": 95},
        event_count=F.sum("frequency"),
        late_count=exact_sum(
            F.when(F.col("delay") > late_after_seconds, F.col("frequency"))
        ),
        max_delay=F.max("delay"),
    )
    return summary.select(
        *group_keys,
        "event_count",
        "late_count",
        "median_delay",
        "p95_delay",
        "max_delay",
    )


def contract_violations(validated: DataFrame) -> DataFrame:
    """Count rejected records per received date and error code, in total and as sole cause, with an example ID."""
    rejected = validated.filter(~is_valid()).withColumn(
        "codes", F.split("error_codes", ",")
    )
    return (
        rejected.withColumn("error_code", F.explode("codes"))
        .groupBy(utc_date("received_at").alias("received_date"), "error_code")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.size("codes") == 1).alias("sole_cause_count"),
            F.min("record_id").alias("example_record_id"),
        )
    )


def delivery_gaps(feed_rows: DataFrame, min_hours: int = 1) -> DataFrame:
    """Find gaps of at least ``min_hours`` full UTC hours in each feed's deliveries.

    A feed outage produces no rejected or late rows, so no other report detects it. A gap is ``ongoing`` if
    the feed has not resumed by the last hour in which any feed delivered. Every feed is expected from the
    first such hour, so a feed that starts late or never delivers also has a gap.
    """
    hour = F.col("hour")
    deliveries = feed_rows.select(
        "source_system",
        micros_to_units(F.unix_micros("landed_at"), MICROS_PER_HOUR).alias("hour"),
    ).distinct()
    delivery_hours = materialize(deliveries, "hours")
    source_systems = F.explode(F.lit([feed.source_system for feed in FEEDS]))
    start_sentinels = delivery_hours.agg((F.min(hour) - 1).alias("hour")).select(
        source_systems, hour
    )
    next_delivery_hour = F.lead(hour).over(
        Window.partitionBy("source_system").orderBy(hour)
    )
    gap_end = F.coalesce("resumed", delivery_hours.agg(F.max(hour) + 1).scalar())
    intervals = delivery_hours.union(start_sentinels).withColumn(
        "resumed", next_delivery_hour
    )
    gaps = intervals.select(
        "source_system",
        F.timestamp_micros((hour + 1) * MICROS_PER_HOUR).alias("silent_from"),
        F.timestamp_micros(gap_end * MICROS_PER_HOUR).alias("silent_until"),
        (gap_end - hour - 1).alias("silent_hours"),
        F.isnull("resumed").alias("ongoing"),
    )
    return gaps.filter(F.col("silent_hours") >= min_hours)

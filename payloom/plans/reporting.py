"""Publish the standard reports."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payloom.analytics.standard import REPORTS
from payloom.functions.amounts import exact_sum
from payloom.functions.times import utc_now
from payloom.operators.projection import union_all
from payloom.sinks.output import store
from payloom.sources import files
from payloom.workspace import run_concurrently

log = logging.getLogger(__name__)

SUMMARY_FILE = "analytics_report.json"


def publish_reports(
    events: DataFrame, output_dir: str, load_counts: Mapping[str, Any] | None = None
) -> dict[str, DataFrame]:
    """Write each standard report in full to ``reports/<name>`` and return the stored reports by name.

    ``analytics_report.json`` is written after all reports complete. It lists their names and counts,
    along with the ``load_counts`` of the load they describe.
    """
    spark = events.sparkSession
    results = run_concurrently(
        spark, *(partial(_publish, name, events, output_dir) for name in REPORTS)
    )
    summary = {
        **(load_counts or {}),
        "timestamp": utc_now().isoformat(),
        "query_count": len(REPORTS),
        "queries": list(REPORTS),
        "results": [metrics for _, metrics in results],
    }
    files.write_json(spark, files.join(output_dir, SUMMARY_FILE), summary)
    return {metrics["query_name"]: report_df for report_df, metrics in results}


def _publish(
    name: str, events: DataFrame, output_dir: str
) -> tuple[DataFrame, dict[str, Any]]:
    report, observation = REPORTS[name], Observation()
    report_df = report.build(events).observe(
        observation,
        F.count("*").alias("row_count"),
        exact_sum(report.count).alias("event_count"),
    )
    stored = store(report_df, files.join(output_dir, "reports", name))
    log.info("Report %s has %d rows.", name, observation.get["row_count"])
    return stored, {"query_name": name, **observation.get}


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``analytics_report.json`` as a DataFrame with one row per report."""
    schema = """
        valid bigint, errors bigint, query_count int,
        results array<struct<query_name: string, row_count: bigint, event_count: bigint>>
    """
    summary = spark.read.schema(schema).json(
        files.join(output_dir, SUMMARY_FILE), multiLine=True
    )
    return summary.select(F.inline("results"), "valid", "errors", "query_count")


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published reports into a common schema: ``query_name``, ``label``, ``txn_count`` and ``value``."""
    return union_all(
        report_df.select(
            F.lit(name).alias("query_name"),
            F.concat_ws("|", *REPORTS[name].labels).alias("label"),
            F.col(REPORTS[name].count).alias("txn_count"),
            F.col(REPORTS[name].value).alias("value"),
        )
        for name, report_df in reports.items()
    )

"""Lossless text exports of events: human-readable CSV with headers, and JSON records for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from payloom.schema import EVENT_V2, TEXT, make_schema
from payloom.sinks.output import overwrite_writer
from payloom.sources.csv_feeds import QUOTE_ESCAPE_OPTIONS

# Reader and writer options for timestamps formatted like 2025-03-09T07:05:00.000000+00:00.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Schema of an exported record. JSON has no exact decimal or timestamp type, so both are serialized as strings.
SERIALIZED_EVENT = make_schema(
    **{field.name: field.dataType for field in EVENT_V2}
    | {"amount": TEXT, "event_timestamp": TEXT}
)

_CSV_OPTIONS = {
    **LOSSLESS_TIMESTAMP_OPTIONS,
    **QUOTE_ESCAPE_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV files with headers, escaping quotes by doubling them.

    Map columns, such as free-form metadata, are serialized as JSON strings.
    """
    json_columns = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, MapType)
    }
    overwrite_writer(df.withColumns(json_columns), path).options(**_CSV_OPTIONS).format(
        "csv"
    ).save()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. CSV has no null value, so null and empty strings are both read as empty strings."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
        .fillna("")
    )


def write_records(events: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON line per event. ``events`` must have a ``metadata`` map column."""
    records = events.withColumn("amount", F.col("amount").cast("string")).select(
        *EVENT_V2.names
    )
    overwrite_writer(records, path).options(
        **LOSSLESS_TIMESTAMP_OPTIONS, ignoreNullFields=False
    ).format("json").save()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON records, leaving ``amount`` and ``event_timestamp`` as strings."""
    return spark.read.schema(SERIALIZED_EVENT).option("mode", "FAILFAST").json(path)

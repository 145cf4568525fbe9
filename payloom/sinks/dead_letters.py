"""Dead letters: rejected rows and their error codes, stored as JSON Lines for producers to inspect and correct.

When loaders share an output directory, each writes its dead letters to a separate partition named after the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from payloom.schema import TEXT, make_schema
from payloom.sinks.exports import LOSSLESS_TIMESTAMP_OPTIONS
from payloom.sinks.output import overwrite_writer
from payloom.sources import files
from payloom.sources.tables import read_or_empty

FEED_DEAD_LETTER = make_schema(
    source_system=TEXT,
    row_id=LongType(),
    source_event_id=TEXT,
    error_codes=TEXT,
    record=TEXT,
)

LOAD_COLUMN = "load"

# Name prefixes of loads whose dead letters contain canonical records rather than feed lines.
_RECORD_LOAD_PATTERN = "^(records|archive|messages)"
_PROVENANCE_SCHEMA = make_schema(
    file=TEXT, file_id=TEXT, record_no=LongType(), line=TEXT, load=TEXT
)
_ORIGIN_COLUMNS = (
    "row_id",
    "file",
    "file_id",
    "record_no",
    "line",
    "record_id",
    "message_id",
)


def origin_columns(df: DataFrame) -> list[str]:
    """Return the provenance columns present in ``df``."""
    return [name for name in _ORIGIN_COLUMNS if name in df.columns]


def as_dead_letters(rejected: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the provenance, ``error_codes``, original ``record`` and any ``extra_columns`` of rejected rows."""
    provenance = origin_columns(rejected)
    return rejected.select(
        "source_system",
        *provenance,
        "source_event_id",
        "error_codes",
        "record",
        *extra_columns,
    )


def write_dead_letters(dead_letters: DataFrame, path: str) -> None:
    """Overwrite the dead letters at ``path``, even with empty input, so that a clean run clears stale ones."""
    overwrite_writer(dead_letters, path).options(
        **LOSSLESS_TIMESTAMP_OPTIONS, ignoreNullFields=False
    ).format("json").save()


def dead_letter_path(base_dir: str, load_name: str) -> str:
    """Return the path of a load's dead-letter partition under the shared ``base_dir``."""
    return files.join(base_dir, f"{LOAD_COLUMN}={load_name}")


def read_dead_letters(
    spark: SparkSession, path: str, schema: StructType = FEED_DEAD_LETTER
) -> DataFrame:
    """Read the dead letters stored at or under ``path``."""
    return read_or_empty(spark, path, schema, "json").select(*schema.names)


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the dead letters at or under ``path`` that contain feed lines, with their provenance columns."""
    dead_letters = read_dead_letters(
        spark, path, StructType([*FEED_DEAD_LETTER, *_PROVENANCE_SCHEMA])
    )
    return dead_letters.filter(
        F.isnull(LOAD_COLUMN) | ~F.col(LOAD_COLUMN).rlike(_RECORD_LOAD_PATTERN)
    ).drop(LOAD_COLUMN)

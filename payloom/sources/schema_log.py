"""Schema evolution log for tables whose loads can add columns.

Each change is a numbered entry in the table's ``_schema`` directory, and the latest entry holds the full schema.
Readers therefore do not need to merge every file's footer, and get nulls for columns missing from older files.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from payloom.errors import SchemaConflictError
from payloom.schema import METADATA_PREFIX
from payloom.sources import files

log = logging.getLogger(__name__)

_SCHEMA_LOG_DIR = "_schema"
_CASE_SENSITIVE = "spark.sql.caseSensitive"


@dataclass(frozen=True)
class TableSchema:
    """A table's ``columns`` and, for each column added after table creation, the name of the load that added it."""

    columns: StructType
    added_by: dict[str, str]

    def widened(self, batch_schema: StructType, load_name: str) -> "TableSchema":
        """Return this schema merged with ``batch_schema``. Conflicts raise here; Parquet would only fail on read."""

        def normalize_name(name: str) -> str:
            return name if name.startswith(METADATA_PREFIX) else name.lower()

        fields_by_name = {
            normalize_name(field.name): field for field in self.columns.toNullable()
        }
        new_fields = []
        for field in batch_schema.toNullable():
            existing = fields_by_name.get(normalize_name(field.name))
            if existing is None:
                new_fields.append(field)
            elif (existing.name, existing.dataType) != (field.name, field.dataType):
                raise SchemaConflictError(
                    f"The table has {existing.simpleString()}, the batch {field.simpleString()}."
                )
        return TableSchema(
            StructType([*self.columns, *new_fields]),
            self.added_by | {field.name: load_name for field in new_fields},
        )


def read_latest_schema(spark: SparkSession, table_path: str) -> TableSchema | None:
    """Return the latest complete entry in the table's schema log, or None if there is none."""
    for name in reversed(
        files.names_in(spark, files.join(table_path, _SCHEMA_LOG_DIR))
    ):
        if entry := files.read_json(
            spark, files.join(table_path, _SCHEMA_LOG_DIR, name)
        ):
            schema = TableSchema(
                StructType.fromJson(entry["columns"]), entry["added_by"]
            )
            enable_case_sensitivity_if_needed(spark, schema.columns.names)
            return schema
    return None


def record_schema(spark: SparkSession, table_path: str, schema: TableSchema) -> None:
    """Append ``schema`` to the table's schema log unless it matches the latest entry."""
    schema = TableSchema(schema.columns.toNullable(), schema.added_by)
    enable_case_sensitivity_if_needed(spark, schema.columns.names)
    if schema != read_latest_schema(spark, table_path):
        version = len(files.names_in(spark, files.join(table_path, _SCHEMA_LOG_DIR)))
        entry = {"columns": schema.columns.jsonValue(), "added_by": schema.added_by}
        files.write_json(
            spark, files.join(table_path, _SCHEMA_LOG_DIR, f"{version:09d}.json"), entry
        )


def enable_case_sensitivity_if_needed(
    spark: SparkSession, column_names: Collection[str]
) -> None:
    """Make the session case-sensitive if any two ``column_names`` differ only in case.

    Spark cannot read or write such columns otherwise. The setting is left enabled because results are read lazily.
    """
    if (
        len({name.lower().upper() for name in column_names}) < len(column_names)
        and spark.conf.get(_CASE_SENSITIVE) != "true"
    ):
        log.warning(
            "Some metadata keys differ only in case, so %s is now on.", _CASE_SENSITIVE
        )
        spark.conf.set(_CASE_SENSITIVE, "true")

"""Atomic, idempotent upserts on plain Parquet using merge-on-read.

Parquet files are immutable, and rewriting a large table for each small batch is too expensive.
Instead, each upsert writes only its own rows to a versioned directory, and readers take each key's
row from the highest version. A directory becomes visible once its commit marker, which is written
last, exists: an interrupted upsert is invisible, and a retry overwrites the same directory. A head
file tracks the active directories, so an upsert does not need to list all previous versions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.errors import NotStoredError
from payloom.operators.latest import latest_per_key
from payloom.sinks.output import overwrite_writer
from payloom.sources import files
from payloom.sources.tables import empty_dataframe

_VERSION_DIR_PATTERN = re.compile(r"([0-9]{20})-(changes|whole)")
_HEAD_FILE = "_head.json"
_COMMIT_MARKER_FILE = "_receipt.json"
_VERSION_COLUMN = "upsert_version"


@dataclass(frozen=True)
class _Part:
    name: str
    size: int
    schema: StructType

    @property
    def version(self) -> int:
        return int(self.name.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one current row for each value of ``keys``.

    Once there are ``compact_after`` deltas totaling at least a quarter of the base snapshot's size, they
    are compacted into a new snapshot, which limits both read and write amplification. Nothing is ever
    deleted; :meth:`superseded` lists the directories that a retention policy may remove.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_after: int = 16

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None for a new table."""
        parts = self._parts()
        return parts[-1].version if parts else None

    def next_version(self) -> int:
        """Return the version to use for the next upsert."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. ``version`` must be at least the latest committed version."""
        parts = self._parts()
        if parts and version < parts[-1].version:
            raise ValueError(
                f"{self.path} is at version {parts[-1].version} and cannot go back to {version}."
            )
        previous_parts = (
            self._parts(before=version)
            if parts and version == parts[-1].version
            else parts
        )
        parts = [
            *previous_parts,
            self._write(df, version, "changes" if previous_parts else "whole"),
        ]
        delta_bytes = sum(part.size for part in parts[1:])
        if len(parts) > self.compact_after and 4 * delta_bytes >= parts[0].size:
            parts = [self._write(self._merged(parts), version, "whole")]
        files.write_json(
            self.spark,
            files.join(self.path, _HEAD_FILE),
            {part.name: part.size for part in parts},
        )

    def read(
        self, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current rows, or the state before a version. With ``schema``, an unwritten table reads as empty."""
        parts = self._parts(before)
        if parts:
            return self._merged(parts)
        if schema is None:
            raise NotStoredError(f"Nothing has been written to {self.path} yet.")
        return empty_dataframe(self.spark, schema)

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or for retrying the last upsert."""
        required_parts = self._parts(before=self.latest_version())
        return [
            files.join(self.path, name)
            for name in self._folders()
            if required_parts and name < required_parts[0].name
        ]

    def _merged(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(parts[-1].schema)
        base = reader.parquet(files.join(self.path, parts[0].name))
        if len(parts) == 1:
            return base.drop(_VERSION_COLUMN)
        deltas = reader.parquet(
            *(files.join(self.path, part.name) for part in parts[1:])
        )
        if len(parts) > 2:
            deltas = latest_per_key(deltas, self.keys, [_VERSION_COLUMN])
        unchanged = base.join(
            deltas, [base[key].eqNullSafe(deltas[key]) for key in self.keys], "anti"
        )
        return unchanged.unionByName(deltas).drop(_VERSION_COLUMN)

    def _write(self, df: DataFrame, version: int, part_type: str) -> _Part:
        name = f"{version:020d}-{part_type}"
        part_dir = files.join(self.path, name)
        versioned = df.withColumn(_VERSION_COLUMN, F.lit(version).cast("long"))
        overwrite_writer(versioned, part_dir).format("parquet").save()
        commit_marker = {
            "size": files.size_in_bytes(self.spark, part_dir),
            "schema": versioned.schema.jsonValue(),
        }
        files.write_json(
            self.spark, files.join(part_dir, _COMMIT_MARKER_FILE), commit_marker
        )
        return _Part(name, commit_marker["size"], versioned.schema)

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.names_in(self.spark, self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _part(self, name: str) -> _Part | None:
        commit_marker = files.read_json(
            self.spark, files.join(self.path, name, _COMMIT_MARKER_FILE)
        )
        return commit_marker and _Part(
            name, commit_marker["size"], StructType.fromJson(commit_marker["schema"])
        )

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the latest committed base snapshot, followed by the deltas committed after it."""
        head = (
            files.read_json(self.spark, files.join(self.path, _HEAD_FILE))
            if before is None
            else None
        )
        if head and (latest_part := self._part(max(head))):
            return [
                _Part(name, size, latest_part.schema) for name, size in head.items()
            ]
        parts = []
        for name in reversed(self._folders()):
            part = self._part(name)
            if part and (before is None or part.version < before):
                parts.append(part)
                if name.endswith("whole"):
                    break
        return parts[::-1]

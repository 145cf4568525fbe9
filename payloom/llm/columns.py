"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null composite key that sorts by id and distinguishes rows that differ in id or text."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))

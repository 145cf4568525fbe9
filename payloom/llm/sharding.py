"""Split documents into contiguous shards of nearly equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.arrays import array_literal
from payloom.llm.columns import text_or_empty
from payloom.llm.ordering import with_prefix_sums
from payloom.workspace import materialize


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and ``slot`` (consecutive position within the shard).

    ``size`` is the text's UTF-8 byte length plus one for a separator, so null and empty texts have size 1.
    Documents are ordered by ``doc_id``, and their cumulative byte range is divided evenly. Each document is
    assigned to the shard containing its midpoint, so a shard deviates from the target size by less than the largest
    document. Texts are never split, so one that exceeds the target size can leave a shard empty.

    Null ids sort first, and ties on id are broken by text hash. Duplicate rows each
    get their own slot. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    # Materializing the generated ids gives duplicate rows a stable order, so they too can be spread across tasks.
    key = F.struct(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
    )
    size = F.octet_length(text_or_empty()).cast("long") + 1
    keyed_df = documents.select(
        F.struct("*").alias("document"), key.alias("key"), size.alias("size")
    )
    materialized_df = materialize(keyed_df, "sized")

    offsets_df, totals = with_prefix_sums(
        materialized_df, bytes_before=F.col("size"), rows_before=F.lit(1)
    )
    doubled_midpoint = (2 * F.col("bytes_before") + F.col("size")).cast("decimal(20,0)")
    shard = F.call_function(
        "div", doubled_midpoint * shards, F.lit(2 * max(totals["bytes_before"], 1))
    )
    offsets_df = offsets_df.withColumn("shard", shard.cast("int"))

    first_row_by_shard = dict(
        offsets_df.groupBy("shard").agg(F.min("rows_before")).collect()
    )
    shard_row_offsets = array_literal(
        [first_row_by_shard.get(shard_id, 0) for shard_id in range(shards)], "long"
    )
    slot = F.col("rows_before") - F.get(shard_row_offsets, "shard")
    document = (
        F.col("document")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
    )
    return offsets_df.select(document.withField("slot", slot).alias("document")).select(
        "document.*"
    )


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write the result of :func:`assign_shards` to the new directory ``path`` as Parquet, partitioned by ``shard``.

    Multiple tasks write each shard, and every file contains consecutive slots in order.
    """
    assign_shards(documents, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)

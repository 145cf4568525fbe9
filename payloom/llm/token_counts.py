"""Token counts computed once per distinct text and tokenizer version, and cached across runs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from payloom.llm.columns import sha256_digest, text_or_empty
from payloom.llm.tasks import split_batches_by_size, configure_python_tasks
from payloom.llm.tokenizing import Vocabulary
from payloom.operators.salting import salted_lookup
from payloom.schema import make_schema
from payloom.sources import files
from payloom.sources.tables import read_or_empty
from payloom.workspace import materialize, materialize_with_metrics

_CACHE_SCHEMA = make_schema(digest=BinaryType(), n_tokens=LongType())


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and a ``from_cache`` flag for each input row.

    The cache is a Parquet table partitioned by a digest of the tokenizer file and library version, and
    keyed by a digest of the normalized text. Each distinct uncached text is encoded once, in full, and its
    count is appended. Entries are immutable, so duplicate appends are harmless.

    By default, normalization only replaces null with an empty string (zero tokens) and repairs invalid UTF-8,
    because a byte-level tokenizer distinguishes all other texts. If given, ``normalize`` is also applied
    before counting. Duplicate rows and rows with a null id are preserved. Empty input returns no rows.
    """
    spark = documents.sparkSession
    cache_path = files.join(cache_dir, f"tokenizer={vocabulary.version_digest}")
    content = F.make_valid_utf8(text_or_empty())
    if normalize:
        content = F.coalesce(normalize(content), F.lit(""))
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = documents.select(
        "doc_id", n_bytes, sha256_digest(content).alias("digest"), content.alias("text")
    )

    doc_digests = materialize(texts.drop("text"), "digests")
    joined = (
        doc_digests.select("digest")
        .distinct()
        .join(read_or_empty(spark, cache_path, _CACHE_SCHEMA), "digest", "left")
    )
    is_miss = F.isnull("n_tokens")
    cache_lookup, metrics = materialize_with_metrics(
        joined.distinct(), "known", misses=F.count_if(is_miss)
    )
    counts = cache_lookup.filter(~is_miss).withColumn("from_cache", F.lit(True))

    if metrics["misses"]:
        configure_python_tasks(spark)
        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        misses = distinct_texts.join(
            cache_lookup.filter(is_miss), "digest", "left_semi"
        )
        new_counts = materialize(
            misses.mapInArrow(
                partial(_count_batch_tokens, vocabulary=vocabulary), _CACHE_SCHEMA
            ),
            "counts",
        )
        new_counts.hint("rebalance").write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("from_cache", F.lit(False)))

    return salted_lookup(doc_digests, counts, ["digest"], spread_by=["doc_id"]).drop(
        "digest"
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        _, offsets = vocabulary.encode(batch["text"])
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": np.diff(offsets)})

"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    packing,
    sharding,
    token_store,
)
from payloom.llm.columns import text_or_empty
from payloom.llm.token_counts import count_tokens
from payloom.llm.tokenizing import Vocabulary
from payloom.llm.url_filter import Rule, classify_pages
from payloom.sources.tables import table_path
from payloom.workspace import output_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOKEN_LIMIT = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using an 85% Jaccard threshold on four-word shingles."""
    return jaccard.find_similarity_components(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 4,096-token training sequences, with a checksum of its token ids."""
    pieces = pack_for_training(read_corpus_table(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` with the production vocabulary and sequence length."""
    return packing.pack_documents(
        documents, Vocabulary.load("word_bpe_49k.json"), capacity=4096, end_id=1
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    return classify_pages(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the strong-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [pattern.kind for pattern in credentials.STRONG_PATTERNS]
    return credentials.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document. Runs that share an ``output_dir`` tokenize only uncached texts."""
    cache_dir = output_path(spark, output_dir, "token_counts")
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir),
        Vocabulary.load("byte_bpe_50k.json"),
        cache_dir,
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    documents = read_corpus_table(spark, data_dir)
    findings = decontamination.find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents, findings)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 contiguous shards of nearly equal byte size, with a checksum of its text."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), shards=16
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages using a model trained with a quarter of the documents held out."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions_df = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out))
    )
    n_languages = F.size("proportions").alias("n_languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's position and checksum."""
    path = output_path(spark, output_dir, "token_store")
    documents = read_corpus_table(spark, data_dir)
    token_store.write_token_store(
        documents, path, Vocabulary.load("byte_bpe_50k.json"), end_id=0
    )
    stored_df = token_store.read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

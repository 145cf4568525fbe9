"""Synthetic corpora and plain Python reference implementations shared across tests."""

import os
import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import sample_data

Document = tuple[int | None, str | None]

# Column names that collide with the operators' own columns or need quoting.
CLASHING_NAMES = """
    key document digest size shard slot slice rank start end length ids spans kept redacted pool spread set_id
    component_id proportions prediction score hash place words tokens host path rule verdict salt anchors
    fingerprint next_text a.b back`tick
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tur sen pa ri on de va"
) -> str:
    """Generate deterministic synthetic text from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Nulls, blank and very long texts, duplicate rows, duplicate IDs, and characters of every UTF-8 byte length.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "Word"),
    (5, generate_text(1, 30)),
    (5, generate_text(1, 30)),
    (5, generate_text(2, 30)),
    (None, generate_text(3, 12)),
    (None, None),
    (-7, "Grüße 🎁 漢字 и\0 <|endoftext|> 12,5"),
    (2**62, generate_text(4, 60_000)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to two partitions, adding ``CLASHING_NAMES`` columns that must not affect results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(table).coalesce(2)
    return df.select("*", *(F.lit("clash").alias(name) for name in CLASHING_NAMES))


def sample_documents(scale: str = "sf0.01") -> list[Document]:
    """Load the sample ``(doc_id, text)`` pairs for the given scale factor."""
    table = pq.read_table(f"{sample_data(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load a public tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the token IDs that the ``tokenizers`` library produces for each full text."""
    encodings = tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def as_bytes(token_ids: Iterable[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(list(token_ids), "<u4").tobytes()

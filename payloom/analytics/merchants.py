"""Merchant entity resolution by fuzzy name matching, since card payments have no merchant id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.text import weighted_mode, is_non_empty, normalize_name
from payloom.operators.components import connected_components
from payloom.operators.salting import with_group_totals
from payloom.workspace import materialize


def cluster_merchant_names(events: DataFrame) -> DataFrame:
    """Cluster merchant name variants and label each cluster with its most frequent name.

    Names are linked if their normalized forms are within Levenshtein distance 1 (one insertion,
    deletion or substitution). Clusters are the connected components of the resulting graph.
    """
    by_name = events.filter(F.col("source_system") == "cards").groupBy(
        "counterparty_name"
    )
    normalized = by_name.agg(F.count("*").alias("txn_count")).withColumn(
        "form", normalize_name("counterparty_name")
    )
    names = materialize(
        normalized.filter(is_non_empty("form")).withColumn(
            "form_id", _digest(F.col("form"))
        ),
        "names",
    )

    components = connected_components(_build_single_edit_edges(names)).toDF(
        "form_id", "component"
    )
    members = with_group_totals(
        names.join(components, "form_id", "left").withColumn(
            "component", F.coalesce("component", "form_id")
        ),
        ["component"],
        spread_by=["counterparty_name"],
        group_name=weighted_mode("counterparty_name", "txn_count"),
        group_txn_count=F.sum("txn_count"),
    )
    return members.select(
        "counterparty_name", "txn_count", "group_name", "group_txn_count"
    )


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build ``form_id`` edges with the same connected components as the full edit-distance-1 graph.

    Two normalized names are within one edit if and only if they share the prefix and suffix around a
    position where each has at most one character. Each name gets a (prefix, suffix) blocking key per
    position. All names in a block are neighbours, so linking each to the block's minimum id is enough
    and avoids pairwise comparison. Block size is bounded by the size of the alphabet.

    Prefixes and suffixes are represented by cumulative XOR hashes, over characters indexed from the start
    and from the end respectively, so the cost is linear in name length.
    """
    position = F.col("at")
    character = F.col("character")
    chars_with_sentinel = F.array_append(
        F.regexp_extract_all("form", F.lit("(?s)."), 0), ""
    )
    distinct_forms = names.select(
        "form_id", "form", F.length("form").alias("length")
    ).distinct()
    characters = distinct_forms.select(
        "form_id", "length", F.posexplode(chars_with_sentinel).alias("at", "character")
    )

    position_window = Window.partitionBy("form_id").orderBy(position)
    prefix_window = position_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_hash = F.xxhash64(character, position)
    reverse_hash = F.xxhash64(character, F.col("length") - position)
    inclusive_suffix_hash = (
        F.bit_xor(reverse_hash)
        .over(full_window)
        .bitwiseXOR(F.coalesce(F.bit_xor(reverse_hash).over(prefix_window), F.lit(0)))
    )
    # The edit is either an insertion before this character, or a substitution or deletion of it.
    suffix_hashes = F.array_compact(
        F.array(
            inclusive_suffix_hash,
            F.when(character != "", inclusive_suffix_hash.bitwiseXOR(reverse_hash)),
        )
    )
    hashed = characters.select(
        "form_id",
        F.bit_xor(forward_hash).over(prefix_window).alias("before"),
        suffix_hashes.alias("after"),
    )
    blocking_keys = hashed.withColumn("after", F.explode("after"))
    return blocking_keys.select(
        "form_id",
        F.min("form_id").over(Window.partitionBy("before", "after")).alias("neighbour"),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))

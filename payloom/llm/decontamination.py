"""Detect benchmark items in documents, even when their numbers, names and units have been substituted.

Items and documents are normalized to *templates*: lowercase words, with typed placeholders in the *slots* that
held numbers, names and units. Token windows from both sides are joined on their hash. A run of matching windows
counts if its slots are consistent, meaning that each item value always maps to the same document value. For
example, "Ann gives Bo 3 kg; how much has Bo?" matches "Cy gives Di 5 lb; how much has Di?", while a text that
asks how much Cy has is a different question.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.bloom import apply_bloom_filter
from payloom.llm.columns import row_key
from payloom.operators.projection import with_columns_evaluated_once
from payloom.workspace import materialize, materialize_with_metrics, release

# Matches numbers, currency and unit symbols, single characters of scripts written without spaces, and words.
_TOKEN_PATTERN = r"[0-9]+(?:[.,][0-9]+){0,6}|[\p{L}\p{M}&&[^぀-鿿]]+|[\p{Sc}%°぀-鿿]"

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()

# Units of length, mass, volume, time, speed, proportion and money.
_UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet
    yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days
    week weeks month months year years mph kph % percent ° degree degrees $ € £ ¥ dollar dollars euro euros
    cent cents
""".split()

# Words that are capitalized at the start of a sentence and should not be treated as names.
_SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for from he her his how if in is it its of
    on she so suppose that the their then there these they this to we what when where which who why with you
""".split()

_NUMBER_PLACEHOLDER = "<number>"
_MIN_FIXED_WORDS = 3
# A window that occurs at least this many times in the benchmark is considered boilerplate.
_BOILERPLATE_THRESHOLD = 8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.85,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return a materialized table with one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The columns are ``key`` (see :func:`payloom.llm.columns.row_key`), ``doc_id``, ``item_id``, ``matched_tokens``,
    ``coverage`` (the fraction of item tokens matched) and ``reparameterised`` (whether any slot value differs).

    An item matches a document if consistent runs of windows cover at least ``min_tokens`` of its tokens, or a
    ``min_coverage`` fraction of them. A run's consistency is its number of distinct slot values (in the item or
    the document, whichever has fewer) divided by its number of distinct item-document value pairs. Verbatim
    window matches always count, and windows that are almost entirely slots must match verbatim. Case and
    punctuation are ignored.

    Numbers are often equal by chance, as in "2 apples and 2 pears". A run that reaches ``min_coverage`` on its
    own is therefore also consistent if its names and units are, regardless of its numbers.

    Items shorter than ``window_size`` are matched as a single window. Items with fewer than ``min_item_tokens``
    tokens are skipped to avoid chance matches, and null or empty texts never match. Duplicate rows count once.
    The result is empty if either input is empty.

    The documents are scanned once, and their windows are pre-filtered with a Bloom filter of the benchmark.
    """
    item_windows = _build_item_windows(benchmark, window_size, min_item_tokens)
    items, metrics = materialize_with_metrics(
        item_windows, "item-windows", widths=F.collect_set("width")
    )
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    meets_threshold = (F.col("matched_tokens") >= min_tokens) | (
        coverage >= min_coverage
    )
    boilerplate = materialize(
        _find_boilerplate_windows(items, meets_threshold), "stock-windows"
    )

    window_start = F.col("place")
    hashes = [
        _window_hash(column, width)
        for width in metrics["widths"] or [window_size]
        for column in ("template", "words")
    ]
    doc_windows = (
        _canonicalize_texts(documents.select(row_key().alias("key"), "text"))
        .withColumn(
            "place",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
        )
        .withColumn("hash", F.explode(F.array(*hashes)))
        .select(
            "key",
            "place",
            "hash",
            _hash_window_tokens("words", window_size).alias("values"),
        )
    )
    # Deduplicate, because a window without slots has identical template and verbatim hashes.
    hits = materialize(apply_bloom_filter(doc_windows, items).distinct(), "hits")
    tokens = _matches(hits, items, boilerplate).select(
        "key",
        "item",
        "item_tokens",
        "item_place",
        "values",
        "is_number",
        (window_start - F.col("item_place")).alias("shift"),
        F.array_max(
            F.zip_with("slots", "values", lambda slot, value: slot != value)
        ).alias("altered"),
        F.posexplode("slots").alias("step", "slot"),
    )

    value_fields = [
        F.get("values", "step").alias("value"),
        F.get("is_number", "step").alias("is_number"),
    ]
    slot_pair = F.when(F.isnotnull("slot"), F.struct("slot", *value_fields))
    position = F.col("item_place") + F.col("step")
    runs = tokens.groupBy("key", "item", "item_tokens", "shift").agg(
        F.collect_set(position).alias("matched"),
        F.collect_set(F.when(F.col("altered"), None).otherwise(position)).alias(
            "verbatim"
        ),
        F.collect_set(slot_pair).alias("pairings"),
    )
    meets_coverage = F.size("matched") / F.col("item_tokens") >= min_coverage
    is_non_numeric_consistent = _is_mapping_consistent(
        F.filter("pairings", lambda pair: ~pair.is_number), min_consistency
    )
    is_consistent = _is_mapping_consistent(F.col("pairings"), min_consistency) | (
        meets_coverage & is_non_numeric_consistent
    )
    is_reparameterised = is_consistent & F.exists(
        "pairings", lambda pair: pair.slot != pair.value
    )
    item_matches = (
        runs.withColumn("changed", is_reparameterised)
        .withColumn(
            "covered",
            F.explode(
                F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim"))
            ),
        )
        .groupBy("key", "item", "item_tokens")
        .agg(
            F.size(F.collect_set("covered")).alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
        .withColumn("coverage", coverage)
        .filter(meets_threshold)
    )
    id_columns = [F.col("key.id").alias("doc_id"), F.col("item.id").alias("item_id")]
    findings = materialize(
        item_matches.select(
            "key", *id_columns, "matched_tokens", "coverage", "reparameterised"
        ),
        "findings",
    )
    release(items, boilerplate, hits)
    return findings


def flag_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``coverage`` and ``reparameterised`` for each input row.

    ``findings`` is the output of :func:`find_contamination`. Coverage is the maximum over the matched items,
    or 0 if there are none. Duplicate rows are preserved.
    """
    findings_by_key = findings.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    rows = documents.select("doc_id", row_key().alias("key")).join(
        findings_by_key, "key", "left"
    )
    return rows.select(
        "doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows listed in ``findings``. A clean row is kept even if it shares its id with a contaminated one."""
    keyed = documents.select(F.struct("*").alias("document"), row_key().alias("key"))
    return keyed.join(findings.select("key"), "key", "left_anti").select("document.*")


def _canonicalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: its lowercase ``words`` and its ``template``."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(_SENTENCE_STARTERS)
        )
        return (
            F.when(
                ((word >= "0") & (word < ":")) | word.isin(_NUMBER_WORDS),
                _NUMBER_PLACEHOLDER,
            )
            .when(word.isin(_UNITS), "<unit>")
            .when(is_name, "<name>")
            .otherwise(word)
        )

    return with_columns_evaluated_once(
        texts.filter(F.isnotnull("text")),
        tokens=F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0),
        words=F.transform("tokens", lambda token: F.lower(token)),
        template=F.zip_with("tokens", "words", to_template_token),
    ).drop("text", "tokens")


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Compute the template and verbatim ``hash`` of each item window, along with the values of its ``slots``."""
    window_start = F.col("place")
    width = F.col("width")
    length = F.size("words")
    slot_words = F.zip_with(
        "words",
        "template",
        lambda word, template_token: F.when(word != template_token, word),
    )
    is_number = F.transform(
        F.slice("template", window_start + 1, width),
        lambda token: token == _NUMBER_PLACEHOLDER,
    )
    items = _canonicalize_texts(
        benchmark.select(row_key("item_id").alias("item"), "text").distinct()
    )
    windows = (
        with_columns_evaluated_once(
            items.filter(length >= max(min_item_tokens, 1)), slot_words=slot_words
        )
        .withColumn("width", F.least(length, F.lit(window_size)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), length - width)))
        .select(
            "item",
            "width",
            length.alias("item_tokens"),
            window_start.alias("item_place"),
            F.slice(_hash_window_tokens("slot_words", window_size), 1, width).alias(
                "slots"
            ),
            is_number.alias("is_number"),
            F.array(
                _window_hash("words", window_size),
                _window_hash("template", window_size),
            ).alias("hashes"),
        )
    )
    has_enough_fixed_words = (
        width - F.size(F.array_compact("slots")) >= _MIN_FIXED_WORDS
    )
    hashes = F.when(has_enough_fixed_words, F.array_distinct("hashes")).otherwise(
        F.slice("hashes", 1, 1)
    )
    return windows.withColumn("hash", F.explode(hashes)).drop("hashes")


def _find_boilerplate_windows(items: DataFrame, meets_threshold: Column) -> DataFrame:
    """Find high-frequency windows, limited to items where those windows alone cannot meet the match threshold."""
    frequent_windows = items.join(
        items.groupBy("hash").count().filter(F.col("count") >= _BOILERPLATE_THRESHOLD),
        "hash",
        "left_semi",
    )
    positions = F.explode(
        F.sequence("item_place", F.col("item_place") + F.col("width") - 1)
    )
    positions_by_item = frequent_windows.withColumn("position", positions).groupBy(
        "item", "item_tokens"
    )
    below_threshold = positions_by_item.agg(
        F.count_distinct("position").alias("matched_tokens")
    ).filter(~meets_threshold)
    return frequent_windows.join(below_threshold.select("item"), "item", "left_semi")


def _matches(hits: DataFrame, items: DataFrame, stock: DataFrame) -> DataFrame:
    """Join document windows to item windows on hash, skipping matches that cannot contribute to a finding.

    Boilerplate windows (``stock``), such as the opening of a multiple-choice question, would cause a many-to-many
    join explosion. They are therefore joined only for document-item pairs that also share another window.
    """
    distinctive_matches = hits.join(
        items.join(stock, ["item", "hash"], "left_anti"), "hash"
    )
    candidate_pairs = distinctive_matches.select("key", "item").distinct()
    return distinctive_matches.unionByName(
        candidate_pairs.join(stock, "item").join(hits, ["key", "hash"])
    )


def _is_mapping_consistent(slot_pairs: Column, min_consistency: float) -> Column:
    """Check whether the distinct pairs of item ``slot`` and document ``value`` form a nearly one-to-one mapping."""
    distinct_count = F.least(
        *(F.size(F.array_distinct(slot_pairs[field])) for field in ("slot", "value"))
    )
    return distinct_count >= min_consistency * F.size(slot_pairs)


def _window_hash(tokens: str, width: int) -> Column:
    """Hash the window of ``width`` tokens starting at ``place``, truncated at the end of the array."""
    return F.xxhash64(
        *(F.get(tokens, F.col("place") + offset) for offset in range(width))
    )


def _hash_window_tokens(tokens: str, width: int) -> Column:
    """Hash each of the ``width`` tokens starting at ``place``, returning null for missing tokens."""
    window_tokens = (F.get(tokens, F.col("place") + offset) for offset in range(width))
    return F.array(
        *(F.when(token.isNotNull(), F.xxhash64(token)) for token in window_tokens)
    )

"""Strict, lossless parsing of JSON objects stored in a column.

``from_json`` alone is too lenient for validation: it converts numbers through doubles, cannot distinguish
``2`` from ``"2"`` or null from missing, and ignores anything after the first value. Every scalar is
therefore first encoded as a tagged string (the string ``"x"`` as ``"|x"``, the literal ``1.10`` as
``"1.10|"``), and an untagged sentinel that the input cannot forge is appended. Objects that
contain only plain strings take a fast path that skips these steps.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.arrays import let

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+'
_LITERAL_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
_SCALAR_PATTERN = rf'"({_STRING_CONTENT_PATTERN})"?|({_LITERAL_PATTERN})(?!\s*+:)'
_TAGGED_SCALAR_PATTERN = rf'(")\|({_STRING_CONTENT_PATTERN}")|"([^"|]++)\|"'
_SIMPLE_MEMBER_PATTERN = r'"[^"\\\x00-\x1f]*+": ?"[^"\\\x00-\x1f]*+"'
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
)
_STRING_MAP_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return (
        text.rlike(_SIMPLE_OBJECT_PATTERN)
        | _apply_to_members(
            text, "struct<end:string>", lambda _: F.lit(True)
        ).isNotNull()
    )


def json_object(text: Column, verbatim: Sequence[str] = ()) -> Column:
    """Parse a JSON object's top-level members into a string map, or return null if ``text`` is not a JSON object.

    Strings are unquoted and JSON null becomes null. Other values are returned as JSON text in their
    original order, with no whitespace between tokens and numbers exactly as written. Members listed in
    ``verbatim`` are returned as JSON text regardless of type. Duplicate keys keep their last value.
    """

    def untag_entry(member: Column) -> Column:
        key = _untag_string(member["key"])
        tagged = member["value"]
        value = (
            F.when(key.isin(*verbatim), _untag_to_json(tagged))
            .when(tagged.startswith("|"), _untag_string(tagged))
            .when(tagged != "null|", _untag_to_json(tagged))
        )
        return F.struct(key, value)

    def untag_members(members: Column) -> Column:
        return F.map_from_entries(F.transform(_deduplicate_keys(members), untag_entry))

    general_result = _apply_to_members(text, _STRING_MAP_TYPE, untag_members)
    if verbatim:
        return general_result
    fast_path_result = let(
        F.from_json(text, _STRING_MAP_TYPE),
        lambda members: F.map_from_entries(_deduplicate_keys(members)),
    )
    return F.when(text.rlike(_SIMPLE_OBJECT_PATTERN), fast_path_result).otherwise(
        general_result
    )


def _apply_to_members(
    text: Column, members_type: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the tagged members of ``text``, or return null if it is not a JSON object."""
    wrapped = F.concat(
        F.lit('{"items":['),
        F.regexp_replace(text, _SCALAR_PATTERN, '"$2|$1"'),
        F.lit(',{"end":""}]}'),
    )
    parsed = F.from_json(
        wrapped, f"items array<{members_type}>, fault string", _STRICT_JSON_OPTIONS
    )

    def apply_if_complete(document: Column) -> Column:
        items = document["items"]
        return F.when(
            document["fault"].isNull() & F.get(items, 1)["end"].isNotNull(),
            func(F.get(items, 0)),
        )

    return let(parsed, apply_if_complete)


def _deduplicate_keys(members: Column) -> Column:
    """Return the last entry for each key, preserving input order. Sorting makes duplicate keys adjacent."""
    keys = F.map_keys(members)
    entries = F.map_entries(members)

    def with_index(member: Column, index: Column) -> Column:
        return F.struct(
            member["key"].alias("key"),
            F.struct(index.alias("at"), member.alias("member")).alias("placed"),
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )
        return F.sort_array(last_entries["placed"])["member"]

    deduplicated = let(
        F.sort_array(F.transform(entries, with_index)), keep_last_per_key
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _untag_string(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(2))


def _untag_to_json(tagged: Column) -> Column:
    quoted = F.btrim(F.to_json(F.array(_untag_string(tagged))), F.lit("[]"))
    nested_json = F.regexp_replace(tagged, _TAGGED_SCALAR_PATTERN, "$1$2$3")
    return (
        F.when(tagged.startswith("|"), quoted)
        .when(tagged.endswith("|"), F.rtrim(tagged, F.lit("|")))
        .when(tagged.contains(r"\uD"), _restore_surrogates(nested_json))
        .otherwise(nested_json)
    )


def _restore_surrogates(nested_json: Column) -> Column:
    """Unescape the surrogate pairs (e.g. emoji) that the JSON parser escapes in nested values."""
    protected = F.replace(nested_json, F.lit(r"\\"), F.lit(r"\u005C\u005C"))
    escaped = F.regexp_replace(protected, r'"|\\(?!uD[89A-F]|u005C)', r"\\$0")
    return F.get(
        F.from_json(F.concat(F.lit('["'), escaped, F.lit('"]')), "array<string>"), 0
    )

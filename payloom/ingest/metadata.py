"""Convert metadata between a free-form map and one column per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.arrays import array_literal
from payloom.functions.text import named
from payloom.schema import METADATA_PREFIX, TEXT, make_schema, metadata_columns
from payloom.sources.schema_log import enable_case_sensitivity_if_needed

# Use one expression per key up to this limit. Above it, query planning and code generation are too expensive.
_SMALL_KEY_COUNT = 32


def find_keys(df: DataFrame) -> list[str]:
    """Return the sorted distinct keys of the ``metadata`` maps, exactly as written."""
    keys_df = df.select(F.explode(F.map_keys("metadata"))).distinct()
    return sorted(key for (key,) in keys_df.collect())


def flatten(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Replace the ``metadata`` map with a nullable ``metadata__<key>`` column for each of ``keys`` (default: all).

    Keys that differ only in case get separate columns, which makes the session case-sensitive.
    """
    keys = find_keys(df) if keys is None else keys
    column_names = [METADATA_PREFIX + key for key in keys]
    if not column_names:
        return df.drop("metadata")
    enable_case_sensitivity_if_needed(df.sparkSession, column_names)
    other_columns = [named(name) for name in df.columns if name != "metadata"]
    if (
        len(keys) <= _SMALL_KEY_COUNT
        and df.schema["metadata"].dataType.simpleString() == "map<string,string>"
    ):
        return df.select(
            *other_columns,
            *(F.col("metadata")[key].alias(METADATA_PREFIX + key) for key in keys)
        )
    # The JSON parser resolves each entry's column by hash lookup, whereas a lookup per column would scan the map.
    metadata_json = F.to_json(
        F.transform_keys(
            "metadata", lambda key, _: F.concat(F.lit(METADATA_PREFIX), key)
        )
    )
    metadata_struct = F.from_json(
        metadata_json,
        make_schema(**dict.fromkeys(column_names, TEXT)),
        {"mode": "FAILFAST"},
    )
    return df.select(*other_columns, F.inline(F.array(metadata_struct)))


def unflatten(df: DataFrame) -> DataFrame:
    """Reverse :func:`flatten`, merging non-null values from the metadata columns and any existing map into one map."""
    column_names = metadata_columns(df.columns)
    keys = [name.removeprefix(METADATA_PREFIX) for name in column_names]
    values = [named(name) for name in column_names]
    if 0 < len(keys) <= _SMALL_KEY_COUNT:
        maps = list(map(_entry_if_not_null, keys, values))
    else:
        metadata_map = F.map_from_arrays(
            array_literal(keys, "string"), F.array(*values).cast("array<string>")
        )
        maps = [_drop_null_values(metadata_map)]
    if "metadata" in df.columns:
        maps.append(_drop_null_values(F.coalesce("metadata", F.create_map())))
    merged_map = F.map_concat(*maps)
    columns_to_drop = {*column_names, "metadata"}
    return df.select(
        *(named(name) for name in df.columns if name not in columns_to_drop),
        merged_map.alias("metadata")
    )


def _entry_if_not_null(key: str, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.create_map(F.lit(key), value.cast(TEXT))
    ).otherwise(F.create_map())


def _drop_null_values(map_col: Column) -> Column:
    return F.map_filter(map_col, lambda _, value: value.isNotNull())

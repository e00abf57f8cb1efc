"""Parsing of JSON strings into typed columns, for both batch and streaming DataFrames.

Nearly all payloads match their producer's exact serialization format. A regex fast path parses
those, so only the rest incur the cost of a JSON parser and per-field type checks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from streamgauge.functions.payloads import is_object, get_json_field, strict_cast
from streamgauge.schemas import MESSAGE_ID, JsonSchema
from streamgauge.session import allow_duplicate_json_keys

# Intermediate columns shared between parsing steps.
JSON = "_json"
USUAL = "_usual"
UNUSUAL = "_unusual"

# Patterns for literals that are guaranteed to fit their type and need no unescaping.
_FAST_PATH_VALUE_PATTERNS = {
    "int": r"(-?+(?:0|[1-9]\d{0,8}+))",
    "bigint": r"(-?+(?:0|[1-9]\d{0,17}+))",
    "double": r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+)",
    "string": r'"([^"\\\x00-\x1f]*+)"',
}
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse a payload for every field the filter references. It does not push a filter on generated
    columns below their generator, while filters on other columns still reach the scan.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*other_cols, inline(array(struct(*columns))))


def with_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into the ``VARIANT`` column ``JSON``.

    The result is null unless the text is exactly one standard JSON value. Spark stops parsing after
    the first value and ignores trailing content, so the text is wrapped in an array with its own
    hash as a sentinel. The sentinel is the second element only after a single, complete value.
    """
    allow_duplicate_json_keys(df.sparkSession)
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    is_valid = try_variant_get(JSON, "$[1]", "bigint") == sentinel
    value = when(is_valid, try_variant_get(JSON, "$[0]", "variant"))
    parsed = df.withColumn(JSON, when(text.isNotNull(), try_parse_json(wrapped)))
    return parsed.withColumn(JSON, value)


def with_json_fields(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Parse like :func:`with_json`, but make ``JSON`` a struct of the named top-level fields.

    This is twice as fast when reading several fields from large objects.
    """
    allow_duplicate_json_keys(df.sparkSession)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"pair":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )
    fields_ddl = "".join(f"`{name}` variant, " for name in field_names)
    schema = f"pair array<struct<{fields_ddl}_seal bigint>>, damage string"
    pair = col(JSON)["pair"]
    is_valid = col(JSON)["damage"].isNull() & (get(pair, 1)["_seal"] == sentinel)
    parsed = df.withColumn(JSON, from_json(wrapped, schema, _STANDARD_JSON_OPTIONS))
    return add_pushdown_barrier(
        parsed.withColumn(JSON, when(is_valid, get(pair, 0))), JSON
    )


def match_fast_path(df: DataFrame, text: Column, json_schema: JsonSchema) -> DataFrame:
    """Add the values of a fast-path match as ``USUAL``, or the unmatched text as ``UNUSUAL``."""
    # Captured values never contain a quote, so it is a safe delimiter. The brace marks a match.
    replacement = '"'.join(
        f"${group}" for group in range(1, len(json_schema.fields) + 2)
    )
    values = split(
        regexp_replace(text, _build_fast_path_pattern(json_schema), replacement), '"'
    )
    matched = get(USUAL, len(json_schema.fields)) == "}"
    return df.withColumn(USUAL, values).withColumns(
        {USUAL: when(matched, col(USUAL)), UNUSUAL: when(~matched, text)}
    )


def fast_path_or_fallback(
    json_schema: JsonSchema, fallbacks: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each named field's value from :func:`match_fast_path`, or else its fallback."""
    field_indexes = {name: index for index, name in enumerate(json_schema.fields)}
    return {
        name: when(col(USUAL).isNull(), fallback).otherwise(
            _cast_fast_path_value(
                get(USUAL, field_indexes[name]), json_schema.fields[name]
            )
        )
        for name, fallback in fallbacks.items()
    }


def parse_standard_json(
    df: DataFrame, text: Column, json_schema: JsonSchema
) -> DataFrame:
    """Add the schema's top-level fields and an ``is_object`` flag. No rows are dropped.

    A missing or mistyped field is null, and all fields are null if the text is not exactly one
    standard JSON object. For duplicate keys, the last value is used.
    """
    parsed = with_json(match_fast_path(df, text, json_schema), col(UNUSUAL))
    fallbacks = {
        name: strict_cast(get_json_field(JSON, name), sql_type)
        for name, sql_type in json_schema.fields.items()
    }
    columns = fast_path_or_fallback(json_schema, fallbacks)
    columns["is_object"] = col(USUAL).isNotNull() | is_object(JSON)
    return add_pushdown_barrier(
        parsed.withColumns(columns).drop(USUAL, UNUSUAL, JSON), *columns
    )


def parse_json(
    df: DataFrame,
    text: Column,
    json_schema: JsonSchema,
    field_names: Sequence[str] = (),
    map_only: bool = False,
) -> DataFrame:
    """Add the named fields of the schema, or all fields by default. No rows are dropped.

    Like :func:`parse_standard_json`, except that single quotes and trailing text are tolerated, and
    a non-string value in a string field is returned as JSON text. ``map_only`` restricts the plan
    to projections, as continuous processing requires.
    """
    field_types = {
        name: json_schema.fields[name] for name in field_names or json_schema.fields
    }
    # Parse numbers as variants: a typed parse would keep a duplicate key's earlier value if the
    # last one has the wrong type.
    numeric_fields = {
        name for name, sql_type in field_types.items() if sql_type != "string"
    }
    schema = ", ".join(
        f"`{n}` {'variant' if n in numeric_fields else sql_type}"
        for n, sql_type in field_types.items()
    )
    json_col = col(JSON)
    fallbacks = {
        n: strict_cast(json_col[n], sql_type) if n in numeric_fields else json_col[n]
        for n, sql_type in field_types.items()
    }
    parsed = (
        match_fast_path(df, text, json_schema)
        .withColumn(JSON, from_json(UNUSUAL, schema))
        .withColumns(fast_path_or_fallback(json_schema, fallbacks))
        .drop(USUAL, UNUSUAL, JSON)
    )
    return parsed if map_only else add_pushdown_barrier(parsed, *field_types)


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where ``column`` is strictly above the threshold, dropping nulls."""
    return df.filter(col(column) > threshold)


def split_malformed(
    df: DataFrame, error_col: str = "error"
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, with the error column dropped, and malformed rows."""
    return df.filter(col(error_col).isNull()).drop(error_col), df.filter(
        col(error_col).isNotNull()
    )


def deduplicate_messages(
    messages: DataFrame, *columns: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message, with only the ``MESSAGE_ID`` columns and ``columns``.

    Rows with the same message ID are exact duplicates, so columns can be pruned before the shuffle.
    If a batch DataFrame is already partitioned by some of the selected columns, pass them as
    ``within`` (not supported for streams). It is then only sorted, by those columns and then the
    rest, and a downstream window can reuse that sort order.
    """
    projected = messages.select(*MESSAGE_ID, *columns)
    if not within:
        return projected.distinct()
    other_cols = [name for name in projected.columns if name not in within]
    row_number = F.row_number().over(
        Window.partitionBy(*within, *other_cols).orderBy("msg_offset")
    )
    return projected.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def _build_fast_path_pattern(json_schema: JsonSchema) -> str:
    """Build a regex that captures a fast-path payload's values and then its closing brace.

    Any other text also matches, but captures nothing.
    """
    body = ""
    for name, sql_type in json_schema.fields.items():
        field_pattern = rf'"{re.escape(name)}": ?+{_FAST_PATH_VALUE_PATTERNS[sql_type]}(?:, ?+(?=")|(?=\}}))'
        body += (
            f"(?:{field_pattern})?+" if name in json_schema.optional else field_pattern
        )
    return rf"(?s)\A(?:\{{{body}(\}})\z|.*+)"


def _cast_fast_path_value(text: Column, sql_type: str) -> Column:
    return text if sql_type == "string" else when(text != "", text.cast(sql_type))

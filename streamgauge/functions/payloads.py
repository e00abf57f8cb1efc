"""Payload decoding and type-aware access to nested JSON values.

JSON is stored as ``VARIANT``. Unlike a typed struct, it distinguishes a missing field (SQL null)
from an explicit null, and ``7`` from ``7.0`` and ``"7"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    make_valid_utf8,
    regexp_extract,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

from streamgauge.functions.numbers import as_column

_QUOTED_INTEGER_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?\d++)\p{IsWhite_Space}*+\z"

# JSON type names, keyed by the first three letters of the SQL type that Spark infers.
_JSON_TYPES = {
    "BIG": "integer",
    "STR": "string",
    "DEC": "decimal",
    "DOU": "decimal",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}


def decode(payload: Column | str = "payload") -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def encode_json(*fields: Column | str) -> Column:
    """Serialize the given fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def get_json_field(value: Column | str, path: str) -> Column:
    """Return the JSON value at a path such as ``durationMs.addBatch``, or SQL null if missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def members(value: Column | str) -> Column:
    """Return a JSON object's fields as a map, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_array_elements(value: Column | str) -> Column:
    """Return a JSON array's elements, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object (false for null)."""
    return coalesce(to_json(value).startswith("{"), lit(False))


def json_type(value: Column | str) -> Column:
    """Return the type: object, array, string, boolean, null, integer (up to 64 bits) or decimal."""
    type_names = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a JSON value to ``int``, ``bigint``, ``double`` or ``string`` without type coercion.

    A type mismatch yields null: a quoted number is not numeric, and ``7.0`` is not an integer.
    """
    actual_type = schema_of_variant(value)
    if sql_type == "double":
        type_matches = substring_index(actual_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    else:
        type_matches = actual_type == ("STRING" if sql_type == "string" else "BIGINT")
    return when(type_matches, try_variant_get(value, "$", sql_type))


def coerce_integer(value: Column, sql_type: str) -> Column:
    """Coerce a JSON value to ``int`` or ``bigint``, returning null on failure.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must be integer literals.
    """
    int_text = regexp_extract(
        try_variant_get(value, "$", "string"), _QUOTED_INTEGER_PATTERN, 1
    )
    return when(
        schema_of_variant(value) == "STRING", int_text.try_cast(sql_type)
    ).otherwise(try_variant_get(value, "$", sql_type))

"""Strict parsing of JSON strings whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON value of that type.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in an array
    forces a full parse, and the appended sentinel is at index 1 only if the text was one complete value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column, expected_sentinel: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == expected_sentinel,
            try_variant_get(pair, "$[0]", data_type),
        )

    # Bind the parsed value to a lambda variable to avoid re-parsing it for each reference.
    return zip_with(array(wrapped), array(sentinel), unwrap)[0]


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level fields as variants, or null if it is not a valid object."""
    return _parse_json_strict(text, "map<string, variant>")


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants, or null if it is not a valid array."""
    return _parse_json_strict(text, "array<variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    sql_to_json_type = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(
        *[lit(type_name) for pair in sql_to_json_type.items() for type_name in pair]
    )
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, sql_type), lit("number"))


def get_string_field(value: Column, name: str) -> Column:
    """Return the named field of a variant object if it is a JSON string, otherwise null."""
    field = try_variant_get(value, f"$.{name}", "variant")
    return when(json_type(field) == "string", field.cast("string"))


def is_json_field_true(text: Column, name: str) -> Column:
    """Return whether ``text`` is a valid JSON object whose top-level field ``name`` is the boolean true."""
    return to_json(try_element_at(parse_json_object(text), lit(name))).eqNullSafe(
        "true"
    )

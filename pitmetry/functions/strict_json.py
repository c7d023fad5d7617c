"""Strict parsing of JSON objects with Spark's built-in parser.

Values are parsed as variants, so a single pass distinguishes numbers from quoted numbers and missing keys
(SQL null) from null values (variant null). Converting variants is slow, so :func:`parse_flat_object`
provides a fast path for objects that don't need these checks.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Randomly generated so that no payload can spoof the end of the wrapper around it.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"

# Matches the next number that is not an object key, along with all text since the previous match.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\-\d]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)

# Maps the prefix of a variant's SQL type to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "STRI": "string",
    "VOID": "null",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}


def parse_flat_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a simple flat object directly into the SQL types in ``fields``. Return null for any other input.

    An object is simple if only its string fields are quoted and all other values are numbers without an
    exponent. Spark's typed parser is too lenient for anything else: it reads ``"12,5"`` as 125. The
    resulting struct is valid if its ``_corrupt`` field is null.
    """
    string_keys = "|".join(
        key for key, sql_type in fields.items() if sql_type == "string"
    )
    entry_pattern = rf'"(?:(?:{string_keys})": ?"(?:[^"\\]++|\\.)*+"|\w++": ?[-.\d]++)'
    is_simple = text.rlike(rf"\A\{{{entry_pattern}(?:, ?{entry_pattern})*+\}}\s*+\z")
    schema_ddl = ", ".join(f"`{key}` {sql_type}" for key, sql_type in fields.items())
    return F.from_json(
        F.when(is_simple, text), f"{schema_ddl}, _corrupt string", _OPTIONS
    )


def quote_numbers(text: Column) -> Column:
    """Quote every JSON number to preserve digits that a variant would round. Invalid JSON remains invalid."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def _parse_once(text: Column, object_type: str) -> Column:
    """Return a single-row generator column with the parsed object, or null if ``text`` is not a JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    and accepted only if a sentinel element immediately follows it. Using a generator prevents the optimizer
    from duplicating the parse expression in every filter that references the result.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":0}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL_KEY} array<{object_type}>, _corrupt string", _OPTIONS
    )

    def unwrap(result: Column) -> Column:
        items = result[_SENTINEL_KEY]
        is_valid = (
            result["_corrupt"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_SENTINEL_KEY].isNotNull()
        )
        return F.when(is_valid, F.get(items, 0))

    return F.explode(F.transform(F.array(parsed), unwrap))


def parse_object_fields(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``keys`` into a struct of variants, keeping the last value of a duplicate key. Use in a ``select``."""
    return _parse_once(
        text,
        "struct<"
        + ", ".join(f"`{key}`: variant" for key in (*keys, _SENTINEL_KEY))
        + ">",
    )


def parse_object_map(text: Column) -> Column:
    """Parse all top-level entries into a map of variants for :func:`deduplicate_entries`. Use in a ``select``."""
    return _parse_once(text, "map<string, variant>")


def deduplicate_entries(entries: Column) -> Column:
    """Return the (key, value) structs of a parsed map, keeping only the last occurrence of each key."""
    keys = F.map_keys(entries)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    all_distinct = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(all_distinct, F.map_entries(entries)).otherwise(
        F.filter(F.map_entries(entries), is_last_occurrence)
    )


def value_kind(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 4)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))

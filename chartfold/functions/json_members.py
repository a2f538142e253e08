"""Parse JSON objects while preserving members with duplicate keys.

Variants do not allow duplicate keys. If a JSON string contains any, every key is prefixed with a
unique index, which the functions in this module strip again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    try_parse_json,
    when,
)

from chartfold.functions import ColumnOrName

# Matches a string literal (including the colon after a key) or the text between two literals.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++'
_KEY_INDEX_PREFIX = r"\A[0-9]+\x00"


def parse_variant(text: ColumnOrName) -> Column:
    """Parse JSON into a variant, allowing duplicate keys. Return null for invalid JSON."""

    def add_key_prefix(token: Column, index: Column) -> Column:
        prefixed_key = concat(lit('"'), index, lit(r"\u0000"), substr(token, lit(2)))
        return when(
            token.startswith('"') & token.endswith(":"), prefixed_key
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    indexed_json = array_join(transform(tokens, add_key_prefix), "")
    return coalesce(try_parse_json(text), try_parse_json(indexed_json))


def get_object_members(value: Column) -> Column:
    """Return an object's members as a map, or null for non-objects. Read keys with `plain_key`."""
    return value.try_cast("map<string,variant>")


def plain_key(key: Column) -> Column:
    """Strip the index prefix, if any, to recover the original key."""
    return regexp_replace(key, _KEY_INDEX_PREFIX, "")


def _has_indexed_keys(members: Column) -> Column:
    return get(map_keys(members), 0).contains("\x00")


def deduplicate_members(members: Column) -> Column:
    """Restore the original keys, keeping one value for each duplicate key."""
    keys = transform(map_keys(members), plain_key)
    names = array_distinct(keys)
    all_values = map_values(members)
    values = transform(names, lambda name: all_values[array_position(keys, name) - 1])
    return when(_has_indexed_keys(members), map_from_arrays(names, values)).otherwise(
        members
    )


def find_duplicate_keys(members: Column) -> Column:
    """Return the original keys that occur more than once."""
    keys = transform(map_keys(members), plain_key)
    duplicates = F.filter(keys, lambda key, index: array_position(keys, key) <= index)
    return when(_has_indexed_keys(members), array_distinct(duplicates)).otherwise(
        array()
    )

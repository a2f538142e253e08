"""Parse and serialize JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chartfold.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_ARRAY_TYPE = ArrayType(StringType())

_PLAIN_STRING = r'"[^"\\\x00-\x1f,]*+"'
_PLAIN_ARRAY = rf"\A\[{_PLAIN_STRING}(?:,{_PLAIN_STRING})*+\]\z"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value. Never returns null.

    `from_json` alone is not enough because it ignores trailing content. The text is instead parsed
    as the first element of an array whose second element must be a sentinel. The sentinel is the
    text's own hash, which the text cannot contain.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(
        from_json(wrapped, _STRING_ARRAY_TYPE, _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def json_strings(text: ColumnOrName) -> Column:
    """Parse a JSON array as `array<string>`, returning null for any other input.

    Null elements stay null, and other non-string elements are returned as JSON text. As a fast
    path, arrays of strings without escapes are split directly, at a third of the cost of parsing.
    """
    text = as_column(text)
    split = F.split(substring(text, 3, length(text) - 4), '","')
    parsed = from_json(text, _STRING_ARRAY_TYPE, _STRICT_JSON_OPTIONS)
    return when(text.rlike(_PLAIN_ARRAY), split).when(is_json(text), parsed)


def _is_object_list(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse one complete JSON object into a struct, returning null for any other input.

    A field of the wrong type becomes null without affecting other fields. Arrays of objects are
    parsed per element, since one malformed element makes `from_json` discard the whole array.
    """

    def parse_field(shallow_struct: Column, field: StructField) -> Column:
        value = shallow_struct[field.name]
        if _is_object_list(field):
            entry_schema = field.dataType.elementType
            value = transform(
                value,
                lambda entry: from_json(entry, entry_schema, _STRICT_JSON_OPTIONS),
            )
        return value.alias(field.name)

    shallow_schema = StructType(
        [
            (
                StructField(field.name, _STRING_ARRAY_TYPE)
                if _is_object_list(field)
                else field
            )
            for field in schema
        ]
    )
    parsed = transform(
        array(from_json(text, shallow_schema, _STRICT_JSON_OPTIONS)),
        lambda shallow_struct: struct(
            *(parse_field(shallow_struct, field) for field in schema)
        ),
    )[0]
    return when(as_column(text).rlike(r"\A\s*\{") & is_json(text), parsed)


def compact_json(value: ColumnOrName) -> Column:
    """Serialize to single-line JSON, omitting null fields but keeping null array elements."""
    return to_json(value, {"ignoreNullFields": "true"})

"""Strict JSON document parsing and lenient value casting.

A malformed document parses to null, so a truncated file is never partially loaded. In a valid
document, a value that does not match the schema becomes null without affecting other values.

JSON is parsed one level at a time, with deeper levels left as strings. This places no limit on
document size and is independent of session configuration. Duplicate keys resolve to the last value.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from aerolake.functions.columns import ColumnOrName, as_column

# Fields of a choice struct (one per type) from a self-describing reader, in order of precedence.
CHOICE_FIELDS = ("string", "int", "double", "boolean")

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '0x1p3' and '12f'.
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_unreadable",
}

# Randomly generated per process so that they cannot collide with document content.
_END_MARK = uuid.uuid4().hex
_TEXT_MARK = uuid.uuid4().hex


def is_json(text: ColumnOrName) -> Column:
    """Return true if the entire string is a single valid JSON value."""
    return _parse_complete_value(text, StringType()).isNotNull()


def parse_json_document(text: ColumnOrName, schema: DataType) -> Column:
    """Parse JSON, returning null unless the entire string is one valid value matching ``schema``.

    Leaf types in ``schema`` must be strings. They accept any value, with arrays and objects
    serialized as compact JSON.
    """
    return _parse_complete_value(text, schema)["value"]


def _parse_complete_value(text: ColumnOrName, schema: DataType) -> Column:
    """Return a struct with the parsed ``value``, or null if parsing fails.

    Spark stops reading after the first value. Parsing ``[text, sentinel]`` forces it to read to the
    end: the sentinel is the second element only if there is no trailing content.
    """
    wrapped = concat(
        lit('{"pair":['), text, lit(f",{json.dumps(_build_sentinel(schema))}]}}")
    )
    wrapper_schema = (
        StructType().add("pair", ArrayType(schema)).add("_unreadable", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        value, sentinel = (get(parsed["pair"], index) for index in (0, 1))
        is_complete = parsed["_unreadable"].isNull() & sentinel.cast("string").contains(
            _END_MARK
        )
        return when(is_complete, struct(value.alias("value")))

    # Bind the parsed value to a lambda argument to avoid reparsing it on every reference.
    return get(
        transform(
            array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def _build_sentinel(schema: DataType) -> object:
    if isinstance(schema, StructType):
        return {schema[0].name: _build_sentinel(schema[0].dataType)}
    if isinstance(schema, MapType):
        return {_END_MARK: None}
    return (
        [_build_sentinel(schema.elementType)]
        if isinstance(schema, ArrayType)
        else _END_MARK
    )


def parse_json_array(text: ColumnOrName, field: str | None = None) -> Column:
    """Split a JSON array, top-level or in ``field``, into elements for :func:`parse_json_element`.

    Strings that look like an array or object get a marker prefix so they are not parsed as one.
    """
    marked = regexp_replace(text, r'"(?=[\[{])', f'"{_TEXT_MARK}')
    array_type = ArrayType(StringType())
    if field is None:
        return parse_json_document(marked, array_type)
    return parse_json_document(marked, StructType().add(field, array_type))[field]


def parse_json_element(text: ColumnOrName, schema: DataType) -> Column:
    """Parse an element from :func:`parse_json_array` down to the first struct level of ``schema``.

    The struct's fields can be passed to this function in turn. Scalars remain strings because feeds
    mix integer, decimal and quoted numbers in one field; casting is left to :func:`lenient_cast`.
    """
    text = as_column(text)
    unmarked = replace(text, lit(_TEXT_MARK))
    if isinstance(schema, StructType):
        source = (
            text if any(_is_nested(field.dataType) for field in schema) else unmarked
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        return from_json(
            when(text.startswith("{"), source), string_schema, _STRICT_JSON_OPTIONS
        )
    if isinstance(schema, ArrayType):
        element_type = schema.elementType
        source = when(
            text.startswith("["), text if _is_nested(element_type) else unmarked
        )
        items = from_json(source, ArrayType(StringType()), _STRICT_JSON_OPTIONS)
        return (
            transform(items, lambda x: parse_json_element(x, element_type))
            if _is_nested(element_type)
            else items
        )
    return unmarked


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType))


def lenient_cast(text: ColumnOrName, target_type: DataType) -> Column:
    """Cast a string to ``target_type``. Invalid or out-of-range values become null, never errors.

    Integral types truncate the fractional part. Booleans accept ``true`` or ``false``, ignoring case.
    """
    text = as_column(text)
    if isinstance(target_type, BooleanType):
        lowercased = lower(text)
        return when(lowercased.isin("true", "false"), lowercased == "true")
    if isinstance(target_type, IntegralType):
        # Try the direct cast first because a double cannot represent every 64-bit ID.
        integer = coalesce(
            text.try_cast(target_type), text.try_cast("double").try_cast(target_type)
        )
        return when(text.rlike(_DECIMAL_NUMBER), integer)
    if isinstance(target_type, (FloatType, DoubleType)):
        number = text.try_cast(target_type)
        return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)
    return text.try_cast(target_type)


def choice_to_string(value: ColumnOrName, source_type: DataType) -> Column:
    """Resolve a choice struct (one field per type) of ``source_type`` to a string.

    Uses the first non-null field in :data:`CHOICE_FIELDS` and ignores all other fields. Non-struct
    values are cast directly.
    """
    value = as_column(value)
    if not isinstance(source_type, StructType):
        return value.cast("string")
    choices = [
        value[name].cast("string")
        for name in CHOICE_FIELDS
        if name in source_type.names
    ]
    return coalesce(*choices, lit(None).cast("string"))


def cast_to_schema(
    value: ColumnOrName, source_type: DataType, target_type: DataType
) -> Column:
    """Recursively convert a value from ``source_type`` to ``target_type`` using lenient casts.

    Fields missing from ``source_type`` become null. Where a scalar is expected, a choice struct is
    unwrapped, and any other struct or array is serialized to JSON.
    """
    value = as_column(value)
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = [
            (
                cast_to_schema(
                    value[f.name], source_type[f.name].dataType, f.dataType
                ).alias(f.name)
                if f.name in source_type.names
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: cast_to_schema(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if _is_nested(target_type):
        return lit(None).cast(target_type)
    is_choice = isinstance(source_type, StructType) and any(
        name in source_type.names for name in CHOICE_FIELDS
    )
    is_nested = _is_nested(source_type) and not is_choice
    return lenient_cast(
        to_json(value) if is_nested else choice_to_string(value, source_type),
        target_type,
    )

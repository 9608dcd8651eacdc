"""Strict JSON parsing using Spark's built-in functions.

This module works around three limitations of ``from_json`` on raw messages:

* It ignores trailing content after the first value. The input is therefore wrapped in a *frame*, an
  envelope document that only parses if the entire input is consumed. The frame's keys are randomized
  and counted, so input that closes the frame early can't forge a valid one.
* It discards an entire array if one element has the wrong type. The few affected rows are reparsed
  as a variant, whose cast nulls only that element.
* It reformats numbers that are read as strings: ``1.50`` becomes ``1.5``. The few affected rows are
  also reparsed, with their numbers *masked* as strings.

For duplicate keys the last value is kept, as in most parsers. Typical rows are parsed only once.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Schemas for objects with arbitrary keys. Values are strings, or variants that preserve the JSON type.
STRING_MAP_TYPE = MapType(StringType(), StringType())
VARIANT_MAP_TYPE = MapType(StringType(), VariantType())

# Maps the first three letters of a variant's type name to its JSON type.
_KINDS = (
    "map('STR', 'string', 'BIG', 'integer', 'DEC', 'decimal', 'DOU', 'decimal', "
    "'VOI', 'null', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array')"
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed",
}
_FRAME, _DOCS, _END = (f"{prefix}{secrets.token_hex(6)}" for prefix in "fde")
# Spark has no per-call option for this. Its only effect is that duplicate keys no longer fail to parse.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# A masked number is a string prefixed with this noncharacter, which Unicode reserves for internal use.
_MASK = chr(0xFDD0)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_VALUE_END = r"\s*+[,}\]]"
# Captures everything from the previous match up to the next number outside a string, then that number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?={_VALUE_END})'
# Matches a masked number and its escaped quotes in nested JSON, or just the mask of a standalone value.
_MASKED_NUMBER = rf'\\"{_MASK}({_NUMBER})\\"|(?<="){_MASK}(?={_NUMBER}")'

# Prefilter for non-integer numbers. Much cheaper than matching only those that Spark reformats.
_FRACTION_OR_EXPONENT = r"[.eE][-+0123456789]+\s*[,}\]]"
_REFORMATTED_NUMBER_PATTERNS = {
    "an exponent": r"\d[eE][-+]?\d++",
    "a trailing zero": r"\.\d+0",
    "a long fraction": r"\.\d{8,}+",
    "a large value": r"\d{8}\.\d++",
    "a tiny value": r"0\.000\d++",
}
_REFORMATTED_NUMBER = (
    f"(?:{'|'.join(_REFORMATTED_NUMBER_PATTERNS.values())}){_VALUE_END}"
)
_NEGATIVE_ZERO = f"-0{_VALUE_END}"


def string_schema(*names: str) -> StructType:
    """Build a schema that reads the given fields as strings and ignores all others."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_object(
    df: DataFrame, text: Column, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``, which is null unless the input is a single JSON object.

    A string field holds the content of a JSON string, or the JSON text of any other value. If the
    schema has only string values, numbers keep their original formatting. A type mismatch nulls only
    the affected field or array element. Whether the input is a valid object is independent of the schema.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    frame_schema = string_schema("failed").add(
        _FRAME, MapType(StringType(), ArrayType(schema))
    )
    frame = col("_frame")
    document = get(frame[_FRAME][_DOCS], 0)
    needs_reparse = frame["failed"].isNotNull() | _any_nested_match(
        document, schema, MapType, _has_duplicate_keys
    )
    if _has_only_strings(schema):
        # A reformatted number contains a decimal point. Checking the parsed values for one first
        # lets many rows skip the regex scan of the full input.
        has_decimal_point = _any_nested_match(
            document, schema, StringType, lambda value: value.contains(".")
        )
        needs_reparse |= (
            has_decimal_point
            & text.rlike(_FRACTION_OR_EXPONENT)
            & text.rlike(_REFORMATTED_NUMBER)
        )
        needs_reparse |= text.contains("-0") & text.rlike(_NEGATIVE_ZERO)
        masked = _read_as_variant(
            regexp_replace(text, _NEXT_NUMBER, f'$1"{_MASK}$2"'), frame_schema
        )
        reparsed = from_json(
            regexp_replace(to_json(masked), _MASKED_NUMBER, "$1"), schema
        )
    else:
        reparsed = _read_as_variant(text, frame_schema)

    # Exploding a single-element array blocks predicate pushdown, which would otherwise repeat
    # the parse for every field that a downstream filter references.
    return (
        df.withColumn("_frame", from_json(_wrap_in_frame(text), frame_schema, _OPTIONS))
        .withColumn(
            output_col,
            explode(
                array(coalesce(when(needs_reparse, reparsed), _unwrap_frame(frame)))
            ),
        )
        .drop("_frame")
    )


def parse_value(spark: SparkSession, text: Column) -> Column:
    """Parse a field extracted by :func:`parse_object` as a variant. Its JSON needs no further validation."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return try_parse_json(text)


def kind_of(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, integer, decimal, string, array or object.

    ``integer`` is an integer literal that fits in 64 bits; ``decimal`` is any other number.
    """
    return expr(_KINDS)[substring(schema_of_variant(value), 1, 3)]


def _wrap_in_frame(text: Column) -> Column:
    return concat(lit(f'{{"{_FRAME}":{{"{_DOCS}":['), text, lit(f'],"{_END}":[]}}}}'))


def _unwrap_frame(frame: Column) -> Column:
    members = frame[_FRAME]
    is_intact = (
        (size(members) == 2) & members[_END].isNotNull() & (size(members[_DOCS]) == 1)
    )
    return when(frame["failed"].isNull() & is_intact, get(members[_DOCS], 0))


def _read_as_variant(text: Column, frame_schema: StructType) -> Column:
    frame = try_parse_json(_wrap_in_frame(text)).try_cast(frame_schema)
    # Wrap the frame in an array so that it is evaluated once rather than once per check.
    return transform(array(frame), _unwrap_frame)[0]


def _has_duplicate_keys(members: Column) -> Column:
    return size(array_distinct(map_keys(members))) < size(members)


def _any_nested_match(
    value: Column,
    schema: DataType,
    target_type: type,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return whether ``value``, or any value nested in it, has ``target_type`` and satisfies ``predicate``."""
    conditions = [predicate(value)] if isinstance(schema, target_type) else []
    if isinstance(schema, StructType):
        conditions += [
            _any_nested_match(value[f.name], f.dataType, target_type, predicate)
            for f in schema
            if _contains_type(f.dataType, target_type)
        ]
    elif isinstance(schema, MapType) and _contains_type(schema.valueType, target_type):
        conditions.append(
            _any_nested_match(
                map_values(value), ArrayType(schema.valueType), target_type, predicate
            )
        )
    elif isinstance(schema, ArrayType) and _contains_type(
        schema.elementType, target_type
    ):
        conditions.append(
            exists(
                value,
                lambda element: _any_nested_match(
                    element, schema.elementType, target_type, predicate
                ),
            )
        )
    return reduce(or_, conditions) if conditions else lit(False)


def _contains_type(schema: DataType, target_type: type) -> bool:
    if isinstance(schema, StructType):
        return any(_contains_type(field.dataType, target_type) for field in schema)
    inner_type = getattr(schema, "valueType", getattr(schema, "elementType", None))
    return isinstance(schema, target_type) or (
        inner_type is not None and _contains_type(inner_type, target_type)
    )


def _has_only_strings(schema: DataType) -> bool:
    if isinstance(schema, StructType):
        return all(_has_only_strings(field.dataType) for field in schema)
    if isinstance(schema, ArrayType):
        return _has_only_strings(schema.elementType)
    if isinstance(schema, MapType):
        return _has_only_strings(schema.valueType)
    return isinstance(schema, StringType)

"""Schema inference and typed parsing for JSON values. Only schemas are collected to the driver."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    every,
    explode,
    first,
    lit,
    nullif,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tideledger.functions.json import VARIANT_MAP_TYPE, kind_of, parse_object
from tideledger.operators.schemas import caseless, column_names
from tideledger.workspace import materialize

# Expected JSON kinds for a field. Nested objects are described by a dict of these.
STRING = frozenset({"string"})
INTEGER = frozenset({"integer"})
NUMBER = frozenset({"integer", "decimal"})
BOOLEAN = frozenset({"boolean"})
ARRAY = frozenset({"array"})

ExpectedKinds = Mapping[str, "frozenset[str] | Expected"]
FieldTypes = dict[str, DataType]

_MIXED_TYPE = VariantType()


def widened_type(kind: Column) -> Column:
    """Aggregate JSON kinds to the name of their narrowest common type, falling back to string."""
    kinds_by_type = {
        "bigint": INTEGER,
        "double": NUMBER,
        "boolean": BOOLEAN,
        "struct": {"object"},
        "array": ARRAY,
    }
    non_null_kind = nullif(kind, lit("null"))
    candidates = [
        when(every(non_null_kind.isin(*kinds)), name)
        for name, kinds in kinds_by_type.items()
    ]
    return coalesce(*candidates, lit("string"))


def count_nested_fields(df: DataFrame, members: str, by: Sequence[str]) -> DataFrame:
    """Count values by ``path`` (an array of keys) and ``kind`` at every level of object nesting.

    Objects with the same schema have the same paths, so each level is reduced to one sample and a
    ``count`` per schema before the next level is exploded. The input is scanned once.
    """
    objects_df = df.select(
        *by, array().cast("array<string>").alias("path"), members, lit(1).alias("count")
    )
    level_dfs = []
    while True:
        value_schema = schema_of_variant("value")
        level_df = materialize(
            objects_df.select(*by, "path", "count", explode(members))
            .groupBy("key", "path", *by, value_schema.alias("shape"))
            .agg(F.sum("count").alias("count"), first("value").alias("value"))
            .select(
                *by, array_append("path", col("key")).alias("path"), "count", "value"
            )
        ).withColumn("kind", kind_of(col("value")))
        level_dfs.append(level_df.drop("value"))
        objects_df = level_df.filter(col("kind") == "object").withColumn(
            members, col("value").try_cast(VARIANT_MAP_TYPE)
        )
        if objects_df.isEmpty():
            return reduce(DataFrame.union, level_dfs)


def infer_types(
    df: DataFrame, members: str, first_by: Sequence[str] = ()
) -> FieldTypes:
    """Infer each field's type from all rows, or from only the first row ordered by ``first_by``.

    Fields with no common type are inferred as variant, and all-null fields as void.
    """
    if first_by:
        df = df.filter(col(members).isNotNull()).orderBy(*first_by).limit(1)
    schemas_df = (
        df.select(explode(members)).groupBy("key").agg(schema_of_variant_agg("value"))
    )
    return {
        field: DataType.fromDDL(
            re.sub(r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", ddl)
        )
        for field, ddl in sorted(schemas_df.collect(), key=_lowercase_first_sort_key)
    }


def expect_objects_as_structs(types: FieldTypes) -> ExpectedKinds:
    """Build expected kinds that keep all objects as structs, even empty ones, which Parquet can't store."""
    structs = {
        field: dtype for field, dtype in types.items() if isinstance(dtype, StructType)
    }
    return {
        field: expect_objects_as_structs({f.name: f.dataType for f in dtype})
        for field, dtype in structs.items()
    }


def nested_as_text(types: FieldTypes) -> FieldTypes:
    """Replace struct and array types with variant so that their values are kept as JSON strings."""
    nested_types = (StructType, ArrayType)
    return {
        field: _MIXED_TYPE if isinstance(dtype, nested_types) else dtype
        for field, dtype in types.items()
    }


def build_typed_columns(
    members: Column | Mapping[str, Column],
    types: FieldTypes,
    expected_kinds: ExpectedKinds | None = None,
    existing_columns: Sequence[str] = (),
    texts: Column | Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Build a typed column for each field in ``types``, avoiding name collisions with ``existing_columns``.

    Values that don't match ``expected_kinds`` become null, so a single bad value can't widen a
    column to string. Other mixed-kind fields do become strings, using the original text from
    ``texts`` when provided.
    """
    expected_kinds = expected_kinds or {}
    names = column_names(types, [*existing_columns, *expected_kinds])
    return {
        name: _cast_value(
            members[field],
            types[field],
            expected_kinds.get(field),
            None if texts is None else texts[field],
        )
        for field, name in names.items()
    }


def may_become_text(types: FieldTypes, expected_kinds: ExpectedKinds) -> bool:
    """Return whether :func:`build_typed_columns` may cast a numeric value in any field to string."""
    return any(
        (
            expected_kinds.get(field) == NUMBER | STRING
            and _scalar_kinds(dtype) not in (INTEGER, STRING)
            if field in expected_kinds
            else dtype == _MIXED_TYPE
        )
        for field, dtype in types.items()
    )


def read_json_strings(
    df: DataFrame, json_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON objects in ``json_col`` with an inferred schema, retaining the ``keep`` columns."""
    parsed_df = parse_object(df, col(json_col), VARIANT_MAP_TYPE, "_members").filter(
        "_members IS NOT NULL"
    )
    return flatten(parsed_df, "_members", infer_types(parsed_df, "_members"), keep)


def flatten(
    df: DataFrame, members: str, types: FieldTypes, keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` followed by a typed column for each field in ``types``, prefixing colliding names.

    Types inferred from other rows may not match. Mismatched values become null and are never rounded.
    """
    columns = []
    for field, name in column_names(types).items():
        value = col(members)[field]
        kinds = _scalar_kinds(types[field])
        typed_value = _cast_value(value, types[field], None)
        if kinds not in (None, STRING):
            typed_value = when(kind_of(value).isin(*kinds), typed_value)
        columns.append(typed_value.alias(escape_reserved_name(name, keep)))
    return df.select(*keep, *columns)


def escape_reserved_name(field: str, reserved: Sequence[str] = ()) -> str:
    """Prefix a field name with ``payload_`` if it collides with a ``reserved`` column.

    Names starting with an underscore are reserved for internal columns. Names that already look
    escaped are prefixed again, so distinct fields never map to the same name.
    """
    base_name = re.sub(r"\A(payload_)+", "", caseless(field))
    is_reserved = base_name.startswith("_") or base_name in map(caseless, reserved)
    return f"payload_{field}" if is_reserved else field


def _lowercase_first_sort_key(row: Sequence) -> tuple[bool, str]:
    return row[0] != row[0].lower(), row[0]


def _cast_value(
    value: Column,
    dtype: DataType,
    expected_kinds: frozenset[str] | ExpectedKinds | None,
    raw_text: Column | None = None,
) -> Column:
    is_struct = isinstance(dtype, StructType) and len(dtype) > 0
    if isinstance(expected_kinds, Mapping) or (expected_kinds is None and is_struct):
        types = (
            {f.name: f.dataType for f in dtype}
            if is_struct
            else dict.fromkeys(expected_kinds, _MIXED_TYPE)
        )
        members = value.try_cast(VARIANT_MAP_TYPE)
        fields = build_typed_columns(members, types, expected_kinds)
        return when(
            members.isNotNull(), struct(*[v.alias(name) for name, v in fields.items()])
        )

    is_array = isinstance(dtype, ArrayType)
    if expected_kinds == ARRAY or (expected_kinds is None and is_array):
        element_type = dtype.elementType if is_array else _MIXED_TYPE
        return transform(
            value.try_cast("array<variant>"),
            lambda element: _cast_value(element, element_type, None),
        )

    kinds = _scalar_kinds(dtype)
    if (
        expected_kinds is None
        or kinds == expected_kinds
        or (kinds == INTEGER and INTEGER < expected_kinds)
    ):
        return _cast_scalar(value, kinds, raw_text)
    return when(
        kind_of(value).isin(*expected_kinds),
        _cast_scalar(value, expected_kinds, raw_text),
    )


def _scalar_kinds(dtype: DataType) -> frozenset[str] | None:
    kinds_by_type = {
        LongType: INTEGER,
        FractionalType: NUMBER,
        BooleanType: BOOLEAN,
        StringType: STRING,
    }
    return next(
        (
            kinds
            for scalar_type, kinds in kinds_by_type.items()
            if isinstance(dtype, scalar_type)
        ),
        None,
    )


def _cast_scalar(
    value: Column, kinds: frozenset[str] | None, raw_text: Column | None
) -> Column:
    sql_types = {
        STRING: "string",
        INTEGER: "bigint",
        NUMBER: "double",
        BOOLEAN: "boolean",
    }
    if kinds in sql_types:
        return value.try_cast(sql_types[kinds])
    if raw_text is not None:
        return raw_text
    # Casting a variant to string renders 4.0 as 4, which would be read back as an integer.
    text = value.try_cast("string")
    is_whole_decimal = (kind_of(value) == "decimal") & text.rlike(r"\A-?\d{1,18}\z")
    return when(is_whole_decimal, concat(text, lit(".0"))).otherwise(text)

"""Schema evolution: naming new columns, widening types, and conforming existing rows to a new schema."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tideledger.functions.columns import column

_INTEGER_SHADOW_PREFIX = "_integer_"


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def caseless(name: str) -> str:
    """Normalize case so that names Spark treats as one column, such as ``id``, ``ID`` and ``ıd``, match."""
    return name.replace("İ", "i").upper().lower()


def column_names(fields: Iterable[str], existing: Iterable[str] = ()) -> dict[str, str]:
    """Map each JSON field name to a column name.

    JSON names are case-sensitive and Spark's aren't. A field keeps its name unless it is empty or
    collides with a name that differs only in case; then a checksum of the name is appended. Columns
    are never dropped, so the mapping is stable across batches.
    """
    canonical_names = {caseless(name): name for name in existing}
    names = {}
    for field in fields:
        is_canonical = (
            field and canonical_names.setdefault(caseless(field), field) == field
        )
        names[field] = field if is_canonical else _with_checksum(field)
    return names


def to_field_name(name: str) -> str:
    """Return the JSON field name for a column; the inverse of :func:`column_names`."""
    stem = name.rpartition("_")[0]
    return stem if name == _with_checksum(stem) else name


def _with_checksum(field: str) -> str:
    return f"{field}_{zlib.crc32(field.encode()):08x}"


def widen(stored: DataType, incoming: DataType) -> DataType:
    """Return the narrowest common type: merge structs, promote numerics, and fall back to string."""
    if isinstance(stored, NullType):
        stored = incoming
    if isinstance(incoming, NullType):
        incoming = stored

    def both_are(type_class: type) -> bool:
        return isinstance(stored, type_class) and isinstance(incoming, type_class)

    if both_are(StructType):
        stored_types = {field.name: field.dataType for field in stored}
        incoming_types = {
            name: incoming[field].dataType
            for field, name in column_names(incoming.names, stored_types).items()
        }
        return StructType(
            [
                StructField(
                    name,
                    widen(
                        stored_types.get(name, NullType()),
                        incoming_types.get(name, NullType()),
                    ),
                )
                for name in stored_types | incoming_types
            ]
        )
    if both_are(ArrayType):
        return ArrayType(widen(stored.elementType, incoming.elementType))
    if both_are(MapType) and stored.keyType == incoming.keyType:
        return MapType(stored.keyType, widen(stored.valueType, incoming.valueType))
    if stored == incoming and not both_are(NullType):
        return stored
    if both_are(IntegralType):
        return LongType()
    return DoubleType() if both_are(NumericType) else StringType()


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Project ``df`` onto ``schema``, filling missing columns with null and casting the rest."""
    schema = as_struct(schema)
    if df.schema.simpleString() == schema.simpleString():
        return df
    field_pairs = _match_source_fields(df.schema, schema)
    unchanged_types = [
        new.dataType
        for new, old in field_pairs
        if old and old.simpleString() == new.simpleString()
    ]
    # ``to`` is faster to plan, but rebuilds nested values and fails on maps with duplicate keys.
    if len(unchanged_types) == len(df.columns) and all(
        isinstance(dtype, AtomicType) for dtype in unchanged_types
    ):
        return df.to(schema)
    return df.select(*[_conform_field(column, old, new) for new, old in field_pairs])


def with_integer_shadow_columns(
    widened: StructType, *sources: StructType
) -> StructType:
    """Add a hidden string column to ``widened`` for each column promoted from integer to double.

    A double loses precision on large integers and formats 4 as 4.0. The shadow column preserves the
    digits, so the original value can be restored if the column later widens to string.
    """
    double_cols = {
        field.name for field in widened if isinstance(field.dataType, DoubleType)
    }
    integer_cols = {
        field.name
        for source in sources
        for field in source
        if isinstance(field.dataType, IntegralType)
    }
    shadow_cols = sorted(
        {_INTEGER_SHADOW_PREFIX + name for name in double_cols & integer_cols}
        - set(widened.names)
    )
    return StructType(
        [*widened, *[StructField(shadow, StringType()) for shadow in shadow_cols]]
    )


def get_integer_shadow_columns(schema: StructType) -> dict[str, str]:
    """Map each shadow column added by :func:`with_integer_shadow_columns` to its source column."""
    return {
        name: name.removeprefix(_INTEGER_SHADOW_PREFIX)
        for name in schema.names
        if name.startswith(_INTEGER_SHADOW_PREFIX)
    }


def conform_losslessly(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform`, but save integers in shadow columns and restore them on widening to string."""
    shadow_cols = get_integer_shadow_columns(schema)
    if not shadow_cols:
        return conform(df, schema)
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    with_shadows = df.withColumns(
        {
            shadow: column(name).cast("string")
            for shadow, name in shadow_cols.items()
            if name in integer_cols
        }
    )
    string_shadows = {
        name: shadow
        for shadow, name in shadow_cols.items()
        if isinstance(schema[name].dataType, StringType)
    }
    return conform(with_shadows, schema).withColumns(
        {
            name: coalesce(column(shadow), column(name))
            for name, shadow in string_shadows.items()
        }
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return (
        spark.range(1)
        .select(lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _match_source_fields(
    source: StructType, target: StructType
) -> list[tuple[StructField, StructField | None]]:
    """Pair each target field with its source field, or with ``None`` if there is no match."""
    source_fields = {
        name: source[field]
        for field, name in column_names(source.names, target.names).items()
    }
    return [(field, source_fields.get(field.name)) for field in target]


def _conform_field(
    get_column: Callable[[str], Column], source: StructField | None, target: StructField
) -> Column:
    if source is None:
        return lit(None).cast(target.dataType).alias(target.name)
    return _conform_value(
        get_column(source.name), source.dataType, target.dataType
    ).alias(target.name)


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = [
            _conform_field(value.getField, old, new)
            for new, old in _match_source_fields(source, target)
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda item: _conform_value(item, source.elementType, target.elementType),
        )
    if isinstance(target, StringType) and not isinstance(
        source, (AtomicType, NullType)
    ):
        return to_json(value)
    return value.cast(target)

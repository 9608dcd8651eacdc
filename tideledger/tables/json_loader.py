"""Ingestion of raw JSON lines into a keyed table, with one commit per batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, when
from pyspark.sql.types import NumericType, VariantType

from tideledger.functions.columns import fill_null_or_empty, is_filled
from tideledger.functions.json import (
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    kind_of,
    parse_object,
)
from tideledger.functions.times import validate_instant, next_instant
from tideledger.operators.inference import (
    INTEGER,
    NUMBER,
    STRING,
    ExpectedKinds,
    FieldTypes,
    infer_types,
    may_become_text,
    build_typed_columns,
    escape_reserved_name,
)
from tideledger.operators.keyed import DEFAULT_PARTITION, SEQUENCE, latest_per_key
from tideledger.session import run_concurrently
from tideledger.tables.keyed_table import KeyedTable
from tideledger.tables.parquet import list_partition_values
from tideledger.tables.spec import MERGE_ON_READ, TableSpec
from tideledger.workspace import cached, scratch_folder

_QUARANTINE_SPEC = TableSpec(["line_id", "batch_time"], table_type=MERGE_ON_READ)
_QUARANTINE_SCHEMA = (
    "line_id bigint, batch_time string, json_text string, reason string"
)


def get_quarantine_table(table: KeyedTable) -> KeyedTable:
    """Return the quarantine table, which holds the lines rejected from ``table`` and their ``reason``."""
    return KeyedTable(
        table.spark, f"{table.path}/quarantine", _QUARANTINE_SPEC, _QUARANTINE_SCHEMA
    )


def load_json_files(
    paths: Sequence[str],
    table: KeyedTable,
    instant: str | None = None,
    expected_types: ExpectedKinds | None = None,
    replace: bool = False,
) -> None:
    """Load text files with :func:`load_json_lines` as a single batch committed at ``instant``.

    Input lines are unordered, so precombine ties within a key are broken by the greatest JSON string.
    """
    instant = validate_instant(instant or next_instant(table.last_instant))
    if not replace and table.has_committed(instant):
        return
    lines = table.spark.read.text(list(paths)).select(
        monotonically_increasing_id().alias("line_id"),
        lit(instant).alias("batch_time"),
        col("value").alias("json_text"),
    )
    load_json_lines(lines, table, expected_types, replace, tie_break="json_text")


def load_json_lines(
    lines: DataFrame,
    table: KeyedTable,
    expected_types: ExpectedKinds | None = None,
    replace: bool = False,
    tie_break: str = "line_id",
) -> None:
    """Commit each batch of ``lines`` (line_id, batch_time, json_text) at its ``batch_time``.

    The table spec defines the record key, precombine and partition fields. The schema is inferred per
    batch, constrained by ``expected_types`` for known fields; a numeric precombine field is never
    widened to string. The first batch overwrites the table if it is new or ``replace`` is set; all other
    batches are upserted. Batches that are already committed are skipped, so an interrupted load can
    resume.
    """
    spark = table.spark
    expected_types = expected_types or {}
    should_overwrite = replace or not table.exists
    if not should_overwrite:
        lines = lines.filter(col("batch_time") > table.last_instant)
    parsed = parse_object(lines, col("json_text"), VARIANT_MAP_TYPE, "members")
    parsed = parsed.withColumn(
        "reason", _get_rejection_reason(table.spec, expected_types)
    )

    # Parse once and stage the result partitioned by batch, so each commit reads only its own partition.
    with scratch_folder(spark, "parsed-lines") as staging_dir:
        parsed.write.partitionBy("batch_time").parquet(staging_dir)
        instants = list_partition_values(spark, staging_dir)
        staged = spark.read.schema(parsed.schema).parquet(staging_dir)
        batches = [
            staged.filter(isnull("reason") & (col("batch_time") == instant))
            for instant in instants
        ]
        rejected = staged.filter("reason IS NOT NULL").drop("members")
        _, *batch_types = run_concurrently(
            spark,
            [
                partial(
                    _write_to_quarantine, rejected, get_quarantine_table(table), replace
                ),
                *[partial(infer_types, batch, "members") for batch in batches],
            ],
        )
        for instant, batch, field_types in zip(
            instants, batches, batch_types, strict=True
        ):
            if field_types:
                with cached(
                    _deduplicate_and_parse(
                        batch, field_types, table, expected_types, tie_break
                    )
                ) as records:
                    (table.overwrite if should_overwrite else table.commit)(
                        records, instant
                    )
                should_overwrite = False
    if should_overwrite and table.exists:
        table.load(table.snapshot().limit(0))


def _write_to_quarantine(
    rejected: DataFrame, quarantine: KeyedTable, replace: bool
) -> None:
    """Write rejected lines, skipping batches that an interrupted load already quarantined."""
    if replace or not quarantine.exists:
        quarantine.overwrite(rejected)
    else:
        quarantined_batches = (
            quarantine.stored_versions().select("batch_time").distinct()
        )
        quarantine.commit(rejected.join(quarantined_batches, "batch_time", "left_anti"))


def _get_rejection_reason(spec: TableSpec, expected_types: ExpectedKinds) -> Column:
    reason = when(isnull("members"), "not_object")
    for name in spec.record_key:
        value = col("members")[name]
        is_valid = is_filled(value.cast("string"))
        if name in expected_types:
            is_valid &= kind_of(value).isin(*expected_types[name])
        reason = reason.when(~is_valid, "no_record_key")
    return reason


def _deduplicate_and_parse(
    batch: DataFrame,
    field_types: FieldTypes,
    table: KeyedTable,
    expected_types: ExpectedKinds,
    tie_break: str,
) -> DataFrame:
    """Convert the batch to typed columns and return the latest record for each key."""
    spec, string_map = table.spec, None
    unconstrained_fields = [
        name
        for name in spec.precombine
        if name in field_types and name not in expected_types
    ]
    precombine_types = {
        name: allowed
        for name in unconstrained_fields
        if (allowed := _get_allowed_precombine_types(batch, name, field_types, table))
    }
    expected_types = {**precombine_types, **expected_types}
    if may_become_text(field_types, expected_types):
        batch, string_map = parse_object(
            batch, col("json_text"), STRING_MAP_TYPE, "texts"
        ), col("texts")
    typed_cols = build_typed_columns(
        col("members"),
        field_types,
        expected_types,
        [*table.schema.names, *spec.key],
        string_map,
    )
    if spec.partition_by:
        partition_value = typed_cols.get(spec.partition_by, lit(None)).cast("string")
        typed_cols[spec.partition_by] = fill_null_or_empty(
            partition_value, DEFAULT_PARTITION
        )
    aliased_cols = [
        column.alias(escape_reserved_name(name)) for name, column in typed_cols.items()
    ]
    order_by = [*(name for name in spec.precombine if name in typed_cols), SEQUENCE]
    return latest_per_key(
        batch.select(*aliased_cols, col(tie_break).alias(SEQUENCE)), spec.key, order_by
    ).drop(SEQUENCE)


def _get_allowed_precombine_types(
    batch: DataFrame, field: str, field_types: FieldTypes, table: KeyedTable
) -> frozenset[str] | None:
    """Return the JSON types that keep a precombine field comparable, or None if no constraint is needed.

    Use numeric types if the table column is numeric, otherwise whichever of numeric or string is more common.
    """
    stored_type = table.schema[field].dataType if field in table.schema.names else None
    if isinstance(field_types[field], NumericType):
        return None
    if not isinstance(stored_type, NumericType) and not isinstance(
        field_types[field], VariantType
    ):
        return None
    type_counts = dict(batch.groupBy(kind_of(col("members")[field])).count().collect())
    numeric_count = sum(type_counts.get(json_type, 0) for json_type in NUMBER)
    if (
        not isinstance(stored_type, NumericType)
        and type_counts.get("string", 0) > numeric_count
    ):
        return STRING
    return NUMBER if "decimal" in type_counts else INTEGER

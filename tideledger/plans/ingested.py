"""Queries over ingested tables: time travel, typed reads, SQL on registered views, and quarantine reprocessing."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tideledger.functions.columns import column
from tideledger.functions.times import current_instant
from tideledger.operators.messages import MESSAGE_ID, QUERY_NAMES
from tideledger.operators.schemas import to_field_name
from tideledger.plans.fleet import CENSUS_TIME
from tideledger.plans.ingest import ingest_all
from tideledger.session import run_concurrently
from tideledger.sources.datasets import MESSAGES
from tideledger.sources.replay import replay
from tideledger.streaming.ingest import REPAIRED, HostReportIngest, PayloadRowIngest
from tideledger.workspace import make_scratch_path

# Spark SQL over the registered views, where the payload's name field is exposed as payload_name.
PACKAGES_BY_RELEASE = """
WITH first_os_rows AS (
    SELECT hostIdentifier, CAST(unixTime AS BIGINT) AS unix_time, `partition`, `offset`,
           min_by(struct(payload_name, version), pos) AS os
    FROM os_rows
    GROUP BY ALL
),
releases AS (
    SELECT hostIdentifier, max_by(os, struct(unix_time, `partition`, `offset`)) AS os
    FROM first_os_rows
    GROUP BY ALL
),
sightings AS (
    SELECT hostIdentifier, payload_name, version, max(CAST(unixTime AS BIGINT)) AS unix_time
    FROM package_rows
    GROUP BY ALL
),
last_runs AS (SELECT hostIdentifier, max(unix_time) AS unix_time FROM sightings GROUP BY ALL)
SELECT coalesce(nullif(os.payload_name, ''), '(unknown)') AS os_name,
       coalesce(nullif(os.version, ''), '(unknown)') AS os_version,
       payload_name AS pkg_name,
       count(DISTINCT hostIdentifier) AS host_count,
       count(DISTINCT nullif(version, '')) AS version_count
FROM last_runs LEFT JOIN releases USING (hostIdentifier) JOIN sightings USING (hostIdentifier, unix_time)
WHERE payload_name <> ''
GROUP BY ALL
"""


def ingest_then_read_history(
    spark: SparkSession, data_dir: str, until: datetime = CENSUS_TIME
) -> DataFrame:
    """Ingest system reports in two phases, then run point-in-time, incremental and current snapshot reads.

    Phase one covers arrivals up to ``until``. Its snapshot plus the incremental changes equals the current state.
    """
    job = HostReportIngest(
        spark, make_scratch_path(spark, "report-ingest"), retain_commits=0
    )
    table = job.reports
    is_early = col("msg_timestamp") <= until

    def ingest_phase(phase: str, condition: Column) -> str:
        with replay(spark, MESSAGES, data_dir, only=condition) as source:
            job.catch_up(source.stream(), checkpoint=f"{job.output}/{phase}-checkpoint")
        return table.last_instant

    cutoff_instant = ingest_phase("early", is_early)
    ingest_phase("late", ~is_early)
    reads = {
        "as_of": table.snapshot(cutoff_instant),
        "incremental": table.incremental(cutoff_instant),
        "now": table.snapshot(current_instant()),
    }
    labeled_dfs = [
        df.select(
            lit(read_kind).alias("read_kind"),
            "host_id",
            *MESSAGE_ID,
            "unix_time",
            job.payload.value("cpu_brand", df.columns).alias("cpu_brand"),
            "value",
        )
        for read_kind, df in reads.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)


def ingest_then_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payload rows, read them with inferred types, and compute each field's non-null count and sum.

    Nested fields are included under dot-separated paths. For arrays, the lengths are summed.
    """
    job = PayloadRowIngest(spark, make_scratch_path(spark, "typed-ingest"))
    ingest_all(job, data_dir)

    def aggregate_fields(query_name: str) -> DataFrame:
        typed_df = job.typed_rows(query_name)
        fields = job.payload.fields(typed_df.columns)
        flattened = [
            entry
            for name, key in fields.items()
            for entry in _flatten_typed_values(
                [key], column(name), typed_df.schema[name].dataType
            )
        ]
        labels = array(*[label for label, _ in flattened]).cast(
            "array<struct<field_path string, data_type string>>"
        )
        metrics = array(*[metric for _, metric in flattened]).cast(
            "array<struct<is_filled boolean, amount double>>"
        )
        return (
            typed_df.select(posexplode(metrics).alias("place", "share"))
            .groupBy("place")
            .agg(
                count_if("share.is_filled").alias("value_count"),
                F.sum("share.amount").alias("total"),
            )
            .withColumn("label", labels[col("place")])
            .select(
                lit(query_name).alias("query_name"), "label.*", "value_count", "total"
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(aggregate_fields, name) for name in QUERY_NAMES]
        ),
    )


def ingest_then_catalog_sql(
    spark: SparkSession, data_dir: str, statement: str = PACKAGES_BY_RELEASE
) -> DataFrame:
    """Ingest all payload rows and run SQL on the registered views; defaults to packages per OS release."""
    output_path = make_scratch_path(spark, "named-ingest")
    job = PayloadRowIngest(
        spark, output_path, payload_columns="payload_name string, version string"
    )
    job.register_views()
    ingest_all(job, data_dir)
    return spark.sql(statement)


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, reprocess quarantined messages, and report whether each was recovered."""
    job = PayloadRowIngest(spark, make_scratch_path(spark, "repaired-ingest"))
    ingest_all(job, data_dir)
    job.reprocess_quarantine()
    repaired_dfs = [
        table.snapshot()
        .filter(REPAIRED)
        .selectExpr(
            "partition AS msg_partition",
            "offset AS msg_offset",
            "true AS recovered",
            "name AS query_name",
            "hostIdentifier AS host_id",
            "CAST(unixTime AS BIGINT) AS unix_time",
        )
        for table in job.tables.values()
    ]
    payload_df = reduce(DataFrame.union, repaired_dfs)
    recovered_df = payload_df.groupBy(*payload_df.columns).agg(
        count("*").cast("int").alias("payload_rows")
    )
    unrecovered_df = job.quarantine.snapshot().select(
        *MESSAGE_ID, lit(False).alias("recovered")
    )
    return recovered_df.unionByName(unrecovered_df, allowMissingColumns=True)


def _flatten_typed_values(
    path: list[str], value: Column, data_type: DataType
) -> Iterator[tuple[Column, Column]]:
    """Yield a (path, type) label and the aggregation inputs for a value and each of its nested fields."""
    if isinstance(data_type, (StringType, StructType)):
        amount = lit(None)
    else:
        amount = array_size(value) if isinstance(data_type, ArrayType) else value
    label = struct(
        lit(".".join(key.replace(".", "\\.") for key in path)).alias("field_path"),
        lit(data_type.simpleString().partition("<")[0]).alias("data_type"),
    )
    yield label, struct(
        value.isNotNull().alias("is_filled"), amount.cast("double").alias("amount")
    )
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_typed_values(
                [*path, to_field_name(field.name)], value[field.name], field.dataType
            )

"""Completeness and latency metrics for host report delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    unix_millis,
    unix_seconds,
)

from tideledger.functions.times import utc_day, utc_hour, utc_text
from tideledger.operators import messages as ops
from tideledger.operators.messages import ARRIVAL_ORDER, SCHEDULE_SECONDS
from tideledger.operators.sequences import (
    OrderedGroups,
    consecutive_pairs,
    lower_median,
)
from tideledger.operators.sketches import distinct_sketch
from tideledger.sources.datasets import MESSAGES
from tideledger.workspace import make_scratch_path, write_and_read

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a host missed scheduled runs of a query.

    ``missed_runs`` is the rounded number of schedule intervals between two consecutive runs, minus
    one. It uses event time (the host's clock), so late delivery does not create a gap.
    """
    runs = ops.reports(MESSAGES.read_for_parsing(spark, data_dir))
    group_keys = ["host_id", "query_name"]
    start = col("lower.unix_time")
    end = col("upper.unix_time")
    intervals = create_map(
        *[lit(entry) for pair in SCHEDULE_SECONDS.items() for entry in pair]
    )
    missed_runs = floor((end - start) / intervals[col("query_name")] + 0.5) - 1
    return (
        consecutive_pairs(
            runs.select(*group_keys, "unix_time"), group_keys, "unix_time"
        )
        .select(
            *group_keys,
            start.alias("gap_start"),
            end.alias("gap_end"),
            missed_runs.alias("missed_runs"),
        )
        .filter(col("missed_runs") > 0)
    )


def late_reports_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's lag from event time to arrival, and count its out-of-order reports.

    Clock skew shifts the minimum, median and maximum lag equally; late delivery shifts only the maximum.
    """
    lag = unix_seconds("msg_timestamp") - col("unix_time")
    reports = _read_reports(spark, data_dir, "host_id", "unix_time").withColumn(
        "lag", lag
    )
    ordered = OrderedGroups(reports, ["host_id", "query_name"], ARRIVAL_ORDER)
    host_stats = (
        ordered.with_earlier_max(col("unix_time"), "newest_before")
        .groupBy("host_id")
        .agg(
            count("*").alias("report_count"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            count_if(col("unix_time") < col("newest_before")).alias("out_of_order"),
        )
    )
    medians = lower_median(ordered.rows, ["host_id"], "lag", "median_lag")
    return host_stats.join(medians, "host_id").select(
        "host_id", "report_count", "min_lag", "median_lag", "max_lag", "out_of_order"
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data freshness as percentiles of the lag from event time to arrival, per query and day.

    Each percentile is an observed lag at approximately the requested rank. Count and maximum are exact.
    """
    lag = unix_millis("msg_timestamp") - 1000 * col("unix_time")
    quantiles = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = percentile_approx(lag, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return (
        _read_reports(spark, data_dir, "unix_time")
        .groupBy("query_name", utc_day("msg_timestamp").alias("arrival_day"))
        .agg(
            count("*").alias("report_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
            F.max(lag).alias("max_ms"),
        )
    )


def approx_active_hosts(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct hosts per hour, per day and overall by merging stored hourly HLL sketches.

    The sketches are written to the new directory ``sketch_dir``. :func:`active_hosts` can merge them
    with sketches from later runs without rereading the messages.
    """
    hourly = (
        _read_reports(spark, data_dir, "host_id")
        .groupBy("query_name", utc_hour("msg_timestamp").alias("hour"))
        .agg(
            count("*").alias("reports"), distinct_sketch(col("host_id")).alias("hosts")
        )
    )
    return active_hosts(
        write_and_read(
            hourly, sketch_dir or make_scratch_path(spark, "hourly-host-sketches")
        )
    )


def active_hosts(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches per query and ``period``: an arrival hour, a date, or ``all``."""
    hour = utc_text("hour")
    periods = array(
        substring_index(hour, ":", 1), substring_index(hour, " ", 1), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("query_name", "period")
        .agg(
            F.sum("reports").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    reports = ops.reports(MESSAGES.read_for_parsing(spark, data_dir))
    return ops.deduplicate_messages(
        reports.select(*ARRIVAL_ORDER, "query_name", *columns)
    )

"""Fleet analytics over host reports: inventory, identity resolution and anomaly detection."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    stack,
    struct,
    trim,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tideledger.functions.columns import (
    ascii_lower,
    fill_null_or_empty,
    is_filled,
    parse_digits,
)
from tideledger.functions.json import string_schema
from tideledger.functions.times import HOUR_SECONDS, utc_day
from tideledger.operators import messages as ops
from tideledger.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tideledger.operators.joins import lookup_join
from tideledger.operators.keyed import latest_per_key
from tideledger.operators.messages import (
    ARRIVAL_ORDER,
    CLOCK_QUERY,
    HOST_CLOCK_ORDER,
    OS_QUERY,
    PACKAGES_QUERY,
    QUERY_NAMES,
    SYSTEM_QUERY,
)
from tideledger.operators.models import magnitude_bin, compute_outlier_scores
from tideledger.operators.packages import get_latest_runs, get_package_entries
from tideledger.operators.sequences import OrderedGroups, daily_running_totals
from tideledger.sources.datasets import DEVICES, MESSAGES, PACKAGE_HISTORY
from tideledger.workspace import materialize

CENSUS_TIME = datetime(2021, 11, 24, 9, 11, 8, tzinfo=timezone.utc)
_UNKNOWN = "(unknown)"
_MACHINE_ID_FIELDS = ("hardware_serial", "computer_name")


def current_host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host with its latest hardware, time zone, OS and package count.

    Values come from the first payload row of each query's latest report, with no fallback to older reports.
    A package list may span multiple messages, so the count covers all messages in the host's latest run.
    """
    messages = MESSAGES.read_for_parsing(spark, data_dir)
    column_sources = {
        "computer_name": (SYSTEM_QUERY, "computer_name"),
        "cpu_brand": (SYSTEM_QUERY, "cpu_brand"),
        "local_timezone": (CLOCK_QUERY, "local_timezone"),
        "os_name": (OS_QUERY, "name"),
        "os_version": (OS_QUERY, "version"),
    }
    reports = ops.reports(
        messages,
        row_type=string_schema(*[field for _, field in column_sources.values()]),
    )

    # Explode package reports to one row per package; other reports yield one row with a null package.
    # Only a package's latest row can show it is in the latest run, so older rows are dropped before the shuffle.
    is_package_report = col("query_name") == PACKAGES_QUERY
    observations = reports.select(
        "host_id",
        "query_name",
        *HOST_CLOCK_ORDER,
        when(~is_package_report, ops.first_row()).alias("row"),
        explode_outer(
            when(is_package_report, array_remove(col("payload.name"), ""))
        ).alias("package"),
    )
    runs = (
        latest_per_key(
            observations, ["host_id", "query_name", "package"], HOST_CLOCK_ORDER
        )
        .select("host_id", "query_name", "unix_time", "package", "row.*")
        .groupBy("host_id", "unix_time")
        .agg(
            F.sum(when(is_package_report, isnotnull("package").cast("int"))).alias(
                "packages"
            ),
            *[
                F.max(_value_for_query(*source)).alias(name)
                for name, source in column_sources.items()
            ],
        )
    )
    return runs.groupBy("host_id").agg(
        F.max("unix_time").alias("last_seen"),
        *[F.max(name).alias(name) for name in column_sources],
        max_by("packages", when(isnotnull("packages"), col("unix_time"))).alias(
            "package_count"
        ),
    )


def cpu_brand_census_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = CENSUS_TIME
) -> DataFrame:
    """Count hosts and logical cores per CPU brand as of the given time.

    Uses each host's latest system report received by ``as_of``, falling back to its row in the device
    table. Brands are trimmed and lowercased before grouping.
    """
    fields = ["cpu_brand", "cpu_logical_cores"]
    messages = MESSAGES.read_for_parsing(spark, data_dir).filter(
        col("msg_timestamp") <= as_of
    )
    observations = ops.first_row_fields(messages, [SYSTEM_QUERY], fields).unionByName(
        DEVICES.read(spark, data_dir).select("host_id", *fields),
        allowMissingColumns=True,
    )
    brand = fill_null_or_empty(ascii_lower(trim("cpu_brand")), _UNKNOWN)
    cores = zeroifnull(parse_digits("cpu_logical_cores", 9))
    return (
        latest_per_key(observations, ["host_id"], ARRIVAL_ORDER)
        .groupBy(brand.alias("cpu_brand"))
        .agg(count("*").alias("host_count"), F.sum(cores).alias("logical_cores"))
    )


def os_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts per OS version at the end of each day, forward-filling hosts that did not report.

    A host's OS comes from its latest report by host clock among those received so far. Counts are running
    totals of version-change deltas, which avoids generating a row per host per day.
    """
    messages = MESSAGES.read_for_parsing(spark, data_dir)
    os_info = struct(
        fill_null_or_empty("name", _UNKNOWN).alias("os_name"),
        fill_null_or_empty("version", _UNKNOWN).alias("os_version"),
    )
    reports = ops.first_row_fields(
        messages, [OS_QUERY], ["name", "version"]
    ).withColumns({"census_day": utc_day("msg_timestamp"), "system": os_info})
    host_window = Window.partitionBy("host_id").orderBy("census_day")
    transitions = (
        latest_per_key(reports, ["host_id", "census_day"], HOST_CLOCK_ORDER)
        .withColumn(
            "entered",
            F.max(struct(*HOST_CLOCK_ORDER, "system")).over(host_window)["system"],
        )
        .withColumn("left", lag("entered").over(host_window))
    )
    delta_columns = stack(lit(2), "entered", lit(1), "left", lit(-1)).alias(
        "system", "host_count"
    )
    deltas = transitions.select("census_day", delta_columns).filter(
        col("system").isNotNull()
    )
    totals = daily_running_totals(
        deltas.select("census_day", "system.*", "host_count"),
        ["os_name", "os_version"],
        "census_day",
    )
    return totals.filter(col("host_count") > 0)


def silent_hosts(
    spark: SparkSession, data_dir: str, quiet_hours: int = 24
) -> DataFrame:
    """Reconcile the device table with the topic, marking hosts ``active``, ``silent`` or ``never_heard``.

    A host is silent if its last report arrived more than ``quiet_hours`` before the topic's last
    message.
    """
    reports = ops.reports(MESSAGES.read_for_parsing(spark, data_dir))
    host_activity = (
        ops.deduplicate_messages(reports.select(*ARRIVAL_ORDER, "host_id"))
        .groupBy("host_id")
        .agg(
            count("*").alias("report_count"),
            F.max("msg_timestamp").alias("last_arrival"),
        )
    )
    devices = DEVICES.read(spark, data_dir).select(
        "host_id", lit(True).alias("in_devices")
    )
    latest_timestamp = (
        MESSAGES.read(spark, data_dir).agg(F.max("msg_timestamp")).scalar()
    )
    inactive_micros = unix_micros(latest_timestamp) - unix_micros("last_arrival")
    status = (
        when(isnull("last_arrival"), "never_heard")
        .when(inactive_micros > quiet_hours * HOUR_SECONDS * 1_000_000, "silent")
        .otherwise("active")
    )
    return host_activity.join(devices, "host_id", "full").select(
        "host_id",
        isnotnull("in_devices").alias("in_devices"),
        zeroifnull("report_count").alias("report_count"),
        "last_arrival",
        status.alias("status"),
    )


def cloned_host_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host IDs reported with multiple serials, whose rows would collide in a table keyed by host.

    ``top_serial`` is the most frequently reported serial for the host ID.
    """
    messages = MESSAGES.read_for_parsing(spark, data_dir)
    reports = ops.deduplicate_messages(
        ops.first_row_fields(messages, [SYSTEM_QUERY], _MACHINE_ID_FIELDS)
    )
    identifiers = reports.unpivot("host_id", list(_MACHINE_ID_FIELDS), "mark", "value")
    is_serial = col("mark") == "hardware_serial"
    serial_sort_key = when(
        is_serial & is_filled("value"), struct(-col("count"), "value")
    )
    return (
        identifiers.groupBy("host_id", "mark", "value")
        .count()
        .groupBy("host_id")
        .agg(
            count_if(is_serial & is_filled("value")).alias("serial_count"),
            count_if(~is_serial & is_filled("value")).alias("name_count"),
            F.sum(when(is_serial, col("count"))).alias("report_count"),
            F.min(serial_sort_key)["value"].alias("top_serial"),
        )
        .filter(col("serial_count") > 1)
    )


def link_host_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link a machine's host IDs across rebuilds using connected components over shared serials or names.

    ``machine_id`` is the smallest host ID in a component. An unlinked host ID forms its own component.
    """
    messages = MESSAGES.read_for_parsing(spark, data_dir)
    reported = ops.payload_rows(
        ops.reports(messages, [SYSTEM_QUERY], string_schema(*_MACHINE_ID_FIELDS))
    )
    devices = DEVICES.read(spark, data_dir).select("host_id", *_MACHINE_ID_FIELDS)
    observations = materialize(
        reported.select("host_id", "row.*").unionByName(devices).distinct()
    )
    identifiers = observations.unpivot(
        "host_id", list(_MACHINE_ID_FIELDS), "mark", "value"
    ).filter(is_filled("value"))
    components = connected_components(
        build_shared_value_edges(identifiers, "host_id", ["value", "mark"])
    )
    non_root_counts = components.groupBy(col("root").alias("machine_id")).count()
    host_to_machine = (
        observations.select("host_id")
        .distinct()
        .join(components.withColumnRenamed("node", "host_id"), "host_id", "left")
        .select("host_id", coalesce("root", "host_id").alias("machine_id"))
    )
    return lookup_join(host_to_machine, non_root_counts, ["machine_id"], "left").select(
        "host_id", "machine_id", (zeroifnull("count") + 1).alias("group_size")
    )


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by an anomaly score based on hardware, OS, packages and reporting behavior.

    Scores are relative to the fleet's distribution. ``anomaly_rank`` 1 is the most anomalous host, and
    ``top_feature`` is the feature that contributes most to a host's score.
    """
    hosts = _build_reporting_profiles(
        MESSAGES.read_for_parsing(spark, data_dir), DEVICES.read(spark, data_dir)
    )
    profiles = materialize(
        hosts.join(
            _build_package_profiles(PACKAGE_HISTORY.read(spark, data_dir)),
            "host_id",
            "full",
        )
    )
    features = {
        name: col(name) if data_type == "string" else magnitude_bin(col(name))
        for name, data_type in profiles.drop("host_id").dtypes
    }
    scores = compute_outlier_scores(profiles, "host_id", features).withColumn(
        "descending", -col("score")
    )
    return (
        OrderedGroups(scores, [], ["descending", "host_id"])
        .with_position("position")
        .select(
            "host_id",
            col("score").alias("anomaly_score"),
            (col("position") + 1).alias("anomaly_rank"),
            "top_feature",
        )
    )


def _value_for_query(query: str, value: str | Column) -> Column:
    return when(
        col("query_name") == query, col(value) if isinstance(value, str) else value
    )


def _build_reporting_profiles(messages: DataFrame, devices: DataFrame) -> DataFrame:
    hardware_fields = [
        "cpu_brand",
        "board_version",
        "cpu_logical_cores",
        "hardware_serial",
    ]
    fields = [*hardware_fields, "physical_memory", "local_timezone", "name", "version"]
    device_rows = devices.select(
        "host_id", "unix_time", lit(SYSTEM_QUERY).alias("query_name"), *hardware_fields
    )
    reports = ops.deduplicate_messages(
        ops.first_row_fields(messages, QUERY_NAMES, fields)
    )

    def get_latest(query: str, value: Column) -> Column:
        return max_by(value, _value_for_query(query, struct(*HOST_CLOCK_ORDER)))

    lag_minutes = (unix_seconds("msg_timestamp") - col("unix_time")) / 60
    return (
        reports.unionByName(device_rows, allowMissingColumns=True)
        .groupBy("host_id")
        .agg(
            get_latest(SYSTEM_QUERY, ascii_lower(trim("cpu_brand"))).alias("cpu_brand"),
            get_latest(SYSTEM_QUERY, trim("board_version")).alias("board_version"),
            get_latest(SYSTEM_QUERY, parse_digits("cpu_logical_cores", 9)).alias(
                "logical_cores"
            ),
            get_latest(SYSTEM_QUERY, parse_digits("physical_memory", 18) / 1e9).alias(
                "memory"
            ),
            get_latest(CLOCK_QUERY, col("local_timezone")).alias("time_zone"),
            get_latest(OS_QUERY, concat_ws(" ", "name", "version")).alias(
                "operating_system"
            ),
            (
                F.min(fill_null_or_empty("hardware_serial", None))
                != F.max("hardware_serial")
            )
            .cast("string")
            .alias("several_serials"),
            count("msg_offset").alias("report_count"),
            F.min(lag_minutes).alias("clock_offset"),
            (F.max(lag_minutes) - F.min(lag_minutes)).alias("longest_delay"),
        )
    )


def _build_package_profiles(history: DataFrame) -> DataFrame:
    installs = (
        get_latest_runs(get_package_entries(history))
        .select("host_id", "pkg_name")
        .distinct()
    )
    hosts_per_package = installs.groupBy("pkg_name").agg(count("*").alias("hosts"))
    return (
        lookup_join(installs, hosts_per_package, ["pkg_name"])
        .groupBy("host_id")
        .agg(
            count("*").alias("package_count"),
            count_if(col("hosts") == 1).alias("unique_packages"),
        )
    )

"""Fleet package analytics: inventory, change detection and host similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tideledger.functions.versions import version_sort_key
from tideledger.operators.clustering import cluster_sets
from tideledger.operators.joins import lookup_join
from tideledger.operators.keyed import diff
from tideledger.operators.packages import (
    PACKAGE_COLUMNS,
    get_latest_runs,
    get_package_entries,
    reported_packages,
)
from tideledger.operators.sequences import snapshot_changes
from tideledger.operators.similarity import similar_pairs
from tideledger.sources.datasets import MESSAGES, PACKAGE_HISTORY
from tideledger.tables import MERGE_ON_READ, KeyedTable, TableSpec
from tideledger.workspace import materialize, make_scratch_path, scratch_folder

INVENTORY_SPEC = TableSpec(("host_id", *PACKAGE_COLUMNS), table_type=MERGE_ON_READ)
_INVENTORY_COLUMNS = (*INVENTORY_SPEC.key, "unix_time", "origin")


def refresh_inventory(inventory: KeyedTable, messages_df: DataFrame) -> None:
    """Replace the package list of every host that reported a newer one, in one commit.

    A plain upsert would keep uninstalled packages forever, so the commit also deletes them.
    """
    with scratch_folder(inventory.spark, "reported-packages") as scratch_dir:
        # An entry belongs to the host's latest run if and only if it was last seen in that run.
        last_seen_df = (
            reported_packages(messages_df).groupBy(*INVENTORY_SPEC.key).max("unix_time")
        )
        reported_df = materialize(
            last_seen_df.toDF(*INVENTORY_SPEC.key, "unix_time"), scratch_dir
        )
        stored_df = inventory.snapshot().select(*_INVENTORY_COLUMNS)
        entries_df = stored_df.unionByName(
            reported_df.withColumn("origin", lit("stream"))
        )
        flagged_df = entries_df.withColumn("is_reported", col("origin") == "stream")
        target_df = (
            get_latest_runs(flagged_df, ["unix_time", "is_reported"])
            .drop("is_reported")
            .distinct()
        )
        inventory.commit(diff(stored_df, target_df, INVENTORY_SPEC.key))


def refresh_host_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each host's last known package list, refresh it from the topic, and return the snapshot."""
    inventory = KeyedTable(
        spark, make_scratch_path(spark, "host-packages"), INVENTORY_SPEC
    )
    inventory.load(
        _read_installed_packages(spark, data_dir)
        .distinct()
        .withColumn("origin", lit("stored"))
    )
    refresh_inventory(inventory, MESSAGES.read_for_parsing(spark, data_dir))
    return inventory.snapshot().select(*_INVENTORY_COLUMNS)


def package_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages installed, removed or changed between each host's consecutive runs.

    Packages are keyed by name and architecture. If a run has several versions, the lexicographic maximum is used.
    """
    entries_df = get_package_entries(PACKAGE_HISTORY.read(spark, data_dir))
    package_key = ["pkg_name", "pkg_arch"]
    change_type = when(isnull("old_value"), "installed").when(
        isnull("new_value"), "removed"
    )
    return snapshot_changes(
        entries_df, ["host_id"], "unix_time", package_key, "pkg_version"
    ).select(
        "host_id",
        "unix_time",
        *package_key,
        change_type.otherwise("changed").alias("change_type"),
        "previous_time",
        col("old_value").alias("old_version"),
        col("new_value").alias("new_version"),
    )


def package_version_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts running each version of each package.

    Only each host's latest run is used. ``share`` is relative to the hosts with any version of the package.
    """
    installed_df = (
        _read_installed_packages(spark, data_dir)
        .select("host_id", "pkg_name", "pkg_version")
        .distinct()
    )
    version_counts_df = installed_df.groupBy("pkg_name", "pkg_version").agg(
        count("*").alias("host_count")
    )
    package_counts_df = installed_df.groupBy("pkg_name").agg(
        count_distinct("host_id").alias("package_hosts")
    )
    popularity_window = Window.partitionBy("pkg_name").orderBy(
        desc("host_count"), "pkg_version"
    )
    return version_counts_df.join(package_counts_df, "pkg_name").withColumns(
        {
            "share": col("host_count") / col("package_hosts"),
            "version_rank": row_number().over(popularity_window),
        }
    )


def outdated_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installed packages that are older than the newest version in the fleet.

    Versions use package manager ordering. Those that don't start with a digit are ignored.
    """
    installed_df = (
        _read_installed_packages(spark, data_dir)
        .filter(col("pkg_version").rlike(r"\A[0-9]"))
        .select("host_id", "pkg_name", "pkg_version")
        .distinct()
    )
    # The sort key is expensive, so compute it once per version. Including the count in the struct stops
    # the optimizer from removing that aggregation as redundant.
    sort_struct = struct(version_sort_key("pkg_version"), "pkg_version", "count")
    latest_versions_df = (
        installed_df.groupBy("pkg_name", "pkg_version")
        .count()
        .select("pkg_name", sort_struct.alias("ranked"))
        .groupBy("pkg_name")
        .agg(F.max("ranked")["pkg_version"].alias("newest_version"))
    )
    return lookup_join(installed_df, latest_versions_df, ["pkg_name"]).filter(
        "pkg_version != newest_version"
    )


def similar_hosts(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all host pairs with nearly identical package sets, such as machines built from the same image.

    ``similarity`` is the Jaccard similarity of the two hosts' package names.
    """
    pairs_df = similar_pairs(
        _read_installed_packages(spark, data_dir), "host_id", "pkg_name", threshold
    )
    return pairs_df.toDF("host_a", "host_b", "shared_packages", "similarity")


def cluster_hosts_by_packages(
    spark: SparkSession, data_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Infer host roles by unsupervised clustering of their installed packages.

    ``distance`` measures how atypical a host is within its cluster. The clustering is deterministic.
    """
    clustered_df = cluster_sets(
        _read_installed_packages(spark, data_dir), "host_id", "pkg_name", num_clusters
    )
    return clustered_df.withColumnRenamed("set_size", "package_count")


def _read_installed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_runs(get_package_entries(PACKAGE_HISTORY.read(spark, data_dir)))

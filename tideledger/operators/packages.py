"""Package inventories. A *run* is all package rows reported by one host at one timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tideledger.functions.columns import is_filled
from tideledger.functions.json import string_schema
from tideledger.operators import messages as ops
from tideledger.operators.joins import lookup_join
from tideledger.operators.keyed import latest_per_key

PACKAGE_COLUMNS = ("pkg_name", "pkg_arch", "pkg_version")


def get_package_entries(df: DataFrame) -> DataFrame:
    """Return rows with a package name, filling null architectures and versions with empty strings."""
    packages_df = df.filter(is_filled("pkg_name")).select(
        "host_id", "unix_time", *PACKAGE_COLUMNS
    )
    return packages_df.fillna("", ["pkg_arch", "pkg_version"])


def reported_packages(messages_df: DataFrame) -> DataFrame:
    """Parse the package reports in ``messages_df`` and apply :func:`get_package_entries`."""
    fields = [name.removeprefix("pkg_") for name in PACKAGE_COLUMNS]
    payload_df = ops.payload_rows(
        ops.reports(messages_df, [ops.PACKAGES_QUERY], string_schema(*fields))
    )
    flattened_df = payload_df.select("host_id", "unix_time", "row.*")
    return get_package_entries(
        flattened_df.toDF("host_id", "unix_time", *PACKAGE_COLUMNS)
    )


def get_latest_runs(
    entries_df: DataFrame, order_by: Sequence[str] = ("unix_time",)
) -> DataFrame:
    """Return the entries from each host's latest run according to ``order_by``. Duplicates are retained."""
    latest_runs_df = latest_per_key(
        entries_df.select("host_id", *order_by).distinct(), ["host_id"], order_by
    )
    return lookup_join(entries_df, latest_runs_df, ["host_id", *order_by], "left_semi")

"""Privacy erasure: rewrite stored data so that no read, including time travel, returns erased subjects.

The cleaned datasets are written to a new directory that can replace the original. Deleting the
original directory is its owner's responsibility.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tideledger.functions.columns import ascii_upper, fill_null_or_empty
from tideledger.functions.json import parse_object, string_schema
from tideledger.operators.joins import fits_broadcast, lookup_join
from tideledger.operators.keyed import DELETE, UPSERT
from tideledger.operators.messages import message_text, text_columns
from tideledger.session import run_concurrently
from tideledger.sources.datasets import (
    DELETE_REQUESTS,
    DEVICES,
    MESSAGES,
    PACKAGE_HISTORY,
    TRIP_LOG,
    TRIPS,
    Dataset,
)
from tideledger.sources.trips import COORDINATES, TRIP_VALUES
from tideledger.workspace import cached, materialize, make_scratch_path, write_and_read

_PERSONAL_COLUMNS = ("rider", "driver", *COORDINATES, "fare")


class IncompleteErasureError(RuntimeError):
    """Raised when post-erasure verification finds a row belonging to an erased subject."""


def erase_riders_from_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Replace every trip version of a requested rider with a tombstone, and return the rewritten history.

    Dropping such a version instead would expose the trip's previous version. The base table holds no
    tombstones, so erased base rows move to the log.
    """
    target_dir = target_dir or make_scratch_path(spark, "erased-riders")
    requests = _read_delete_requests(spark, data_dir, "rider")
    riders = _distinct_subjects(
        requests.select(col("subject_id").alias("rider"), lit(True).alias("erased"))
    )
    base = TRIPS.read(spark, data_dir)
    erased_base = lookup_join(base, riders, ["rider"])
    log = lookup_join(
        TRIP_LOG.read(spark, data_dir).distinct(), riders, ["rider"], "left"
    )
    is_retained = isnull("erased")
    new_log = log.unionByName(erased_base, allowMissingColumns=True).withColumns(
        {
            **{name: when(is_retained, col(name)) for name in _PERSONAL_COLUMNS},
            "op": when(is_retained, col("op")).otherwise(DELETE),
            "erased": ~is_retained,
        }
    )
    new_base = lookup_join(base, riders, ["rider"], "left_anti")
    stored_base, stored_log = run_concurrently(
        spark,
        [
            partial(write_and_read, new_base, TRIPS.path(target_dir)),
            partial(write_and_read, new_log, TRIP_LOG.path(target_dir)),
        ],
    )
    history = stored_log.unionByName(
        stored_base.withColumns({"op": lit(UPSERT), "erased": lit(False)}),
        allowMissingColumns=True,
    )
    _verify_erased(history, riders.select("rider"), target_dir)
    return history.select(
        "partitionpath",
        "uuid",
        "commit_time",
        "change_id",
        "op",
        *TRIP_VALUES,
        "erased",
    )


def erase_hosts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rewrite the host datasets without the requested hosts, and count removed rows per host and table."""
    target_dir = target_dir or make_scratch_path(spark, "erased-hosts")
    requests = _read_delete_requests(spark, data_dir, "host")
    requested_hosts = requests.select(ascii_upper("subject_id").alias("owner"))
    hosts = _distinct_subjects(requested_hosts)

    def erase(
        dataset: Dataset, with_owner: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        path = dataset.path(target_dir)
        with cached(with_owner(dataset.read_for_parsing(spark, data_dir))) as rows:
            lookup_join(rows, hosts, ["owner"], "left_anti").drop(
                "owner"
            ).write.parquet(path)
            counts = materialize(
                requested_hosts.distinct().join(
                    rows.groupBy("owner").count(), "owner", "left"
                )
            )
        _verify_erased(
            with_owner(dataset.read_for_parsing(spark, target_dir)), hosts, path
        )
        return counts.select(
            col("owner").alias("host_id"),
            lit(dataset.name).alias("table_name"),
            zeroifnull("count").alias("rows_removed"),
        )

    owner_resolvers = {
        MESSAGES: _with_message_owner,
        DEVICES: _with_host_owner,
        PACKAGE_HISTORY: _with_host_owner,
    }
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(erase, *job) for job in owner_resolvers.items()]
        ),
    )


def _read_delete_requests(
    spark: SparkSession, data_dir: str, subject_kind: str
) -> DataFrame:
    requests = DELETE_REQUESTS.read(spark, data_dir)
    return requests.filter(
        (col("subject_kind") == subject_kind) & (col("subject_id") != "")
    )


def _distinct_subjects(subjects: DataFrame) -> DataFrame:
    return (
        broadcast(subjects.distinct())
        if fits_broadcast(subjects)
        else subjects.distinct()
    )


def _verify_erased(rows: DataFrame, subjects: DataFrame, path: str) -> None:
    remaining_subjects = rows.select(*subjects.columns).distinct()
    if not remaining_subjects.join(subjects, subjects.columns, "left_semi").isEmpty():
        raise IncompleteErasureError(f"{path} still holds rows of erased subjects")


def _with_host_owner(rows: DataFrame) -> DataFrame:
    return rows.withColumn("owner", ascii_upper("host_id"))


def _with_message_owner(messages: DataFrame) -> DataFrame:
    """Add ``owner`` from the host identifier, falling back to the message key (e.g. for truncated payloads)."""
    parsed = parse_object(
        messages, message_text(), string_schema("hostIdentifier"), "envelope"
    )
    host_id = coalesce(
        fill_null_or_empty(col("envelope.hostIdentifier"), None), text_columns()["key"]
    )
    return parsed.withColumn("owner", ascii_upper(host_id)).drop("envelope")

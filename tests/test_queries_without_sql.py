"""Check queries with no exact SQL equivalent against brute-force results or their accuracy guarantees."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.awkward_data import (
    make_message,
    make_snapshot_envelope,
    write_random_data_sets,
    write_data_sets,
)
from tests.support import create_df, collect_rows, collect_sql_rows
from tests.version_order import version_order
from tideledger.operators.inference import escape_reserved_name
from tideledger.operators.keyed import OP
from tideledger.operators.messages import (
    CLOCK_QUERY,
    OS_QUERY,
    PACKAGES_QUERY,
    SYSTEM_QUERY,
)
from tideledger.operators.schemas import column_names
from tideledger.plans import (
    delivery,
    delivery_sql,
    fares,
    fares_sql,
    fleet,
    fleet_sql,
    messages,
    messages_sql,
    packages,
    packages_sql,
    streams,
    streams_sql,
    writes,
    writes_sql,
)
from tideledger.sources.datasets import MESSAGES, TRIP_LOG
from tideledger.tables import KeyedTable
from tideledger.tables.parquet import SMALL_FILE_BYTES

pytestmark = pytest.mark.usefixtures("chosen_size")


def assert_last_column_is_close(df, expected):
    """Assert that the last column is within tolerance (5% relative or 2 absolute) and the others match exactly."""
    estimates = {row[:-1]: row[-1] for row in collect_rows(df).elements()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=0.05, abs=2
    )


def expected_column_value(column_type, json_type, text):
    """Convert a JSON value to ``column_type``, returning None on a type mismatch or overflow."""
    if column_type == "string":
        return text
    if json_type == "BOOLEAN":
        return text == "true" if column_type == "boolean" else None
    if column_type == "double" and json_type in ("BIGINT", "UBIGINT", "DOUBLE"):
        return float(text)
    is_integer = json_type in ("BIGINT", "UBIGINT") and int(text) < 2**63
    return int(text) if column_type == "bigint" and is_integer else None


def test_stream_deduplicates_resent_reports(spark, data_dir):
    input_rows = collect_sql_rows(streams_sql.REPORT_COPIES, data_dir)
    deduplicated_rows = list(
        collect_rows(streams.stream_drop_resends(spark, data_dir)).elements()
    )
    assert set(deduplicated_rows) <= set(input_rows)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in input_rows}
    )


def test_approx_active_hosts_is_within_tolerance(spark, data_dir):
    exact_counts = collect_sql_rows(delivery_sql.EXACT_ACTIVE_HOSTS, data_dir)
    assert_last_column_is_close(
        delivery.approx_active_hosts(spark, data_dir), exact_counts
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_group = {
        row[:2]: row[2]
        for row in collect_sql_rows(delivery_sql.SORTED_DELIVERY_LAGS, data_dir)
    }
    rows = delivery.approx_delivery_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags_by_group)
    for row in rows:
        lags = lags_by_group[row[:2]]
        assert (row.report_count, row.max_ms) == (len(lags), lags[-1])
        for quantile, lag in (
            (0.50, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - quantile * len(lags)) <= 0.005 * len(lags) + 1
                for rank in ranks
            )


@pytest.mark.parametrize(
    ("query", "query_name", "schema_rows"),
    [
        (messages.flatten_clock_inferred, CLOCK_QUERY, None),
        (messages.flatten_os_by_first_row, OS_QUERY, 1),
    ],
    ids=["all_rows", "first_row"],
)
def test_inferred_columns_match_payload_values(
    spark, data_dir, query, query_name, schema_rows
):
    reference_rows = collect_sql_rows(messages_sql.PAYLOAD_MEMBERS, data_dir)
    payloads = {
        row[1:4]: row[4] or [] for row in reference_rows if row[0] == query_name
    }
    fields = {
        field
        for members in list(payloads.values())[:schema_rows]
        for field, _, _ in members
    }

    flattened_df = query(spark, data_dir)
    id_columns = flattened_df.columns[:5]
    types = dict(flattened_df.dtypes[5:])
    rows = flattened_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(payloads) and len(types) == len(
        fields
    )
    names = {
        field: escape_reserved_name(name, id_columns)
        for field, name in column_names(fields, types).items()
    }
    for row in rows:
        expected = dict.fromkeys(types) | {
            names[field]: expected_column_value(types[names[field]], *value)
            for field, *value in payloads[row[:3]]
            if field in fields
        }
        assert row[5:] == tuple(expected.values())


def test_outdated_packages_match_reference_version_ordering(spark, data_dir):
    installs = collect_sql_rows(packages_sql.INSTALLED_PACKAGES, data_dir)
    installs = [row for row in installs if "0" <= row[2][:1] <= "9"]
    latest_versions = {
        name: version
        for _, name, version in sorted(installs, key=lambda row: version_order(row[2]))
    }
    expected = [
        (*row, latest_versions[row[1]])
        for row in installs
        if row[2] != latest_versions[row[1]]
    ]
    assert collect_rows(packages.outdated_packages(spark, data_dir)) == Counter(
        expected
    )


def test_hosts_are_assigned_to_nearest_centroid(spark, data_dir):
    host_packages = defaultdict(frozenset)
    for host, name, _ in collect_sql_rows(packages_sql.INSTALLED_PACKAGES, data_dir):
        host_packages[host] |= {name}
    rows = packages.cluster_hosts_by_packages(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (host, len(names)) for host, names in host_packages.items()
    )

    cluster_sizes = Counter(row.cluster_id for row in rows)
    centroids = defaultdict(Counter)
    for host, package_count, cluster, _ in rows:
        centroids[cluster].update(
            dict.fromkeys(
                host_packages[host], package_count**-0.5 / cluster_sizes[cluster]
            )
        )
    squared_norms = {
        cluster: sum(x**2 for x in centroid.values())
        for cluster, centroid in centroids.items()
    }

    def squared_distance(host, cluster):
        dot_product = sum(
            centroids[cluster][name] for name in host_packages[host]
        ) / math.sqrt(len(host_packages[host]))
        return 1 + squared_norms[cluster] - 2 * dot_product

    assert all(
        row.distance
        == pytest.approx(squared_distance(row.host_id, row.cluster_id), abs=1e-9)
        for row in rows
    )
    misassigned = [
        row
        for row in rows
        if any(
            squared_distance(row.host_id, c) < row.distance - 1e-9 for c in centroids
        )
    ]
    assert len(misassigned) <= 0.05 * len(rows)
    num_distinct_sets = len(set(host_packages.values()))
    assert set(cluster_sizes) <= set(range(8)) and len(cluster_sizes) >= min(
        6, num_distinct_sets / 2
    )
    assert (
        len({(host_packages[row.host_id], row.cluster_id) for row in rows})
        == num_distinct_sets
    )


def test_fare_model_is_as_accurate_as_least_squares_on_holdout_trips(spark, data_dir):
    baseline = collect_sql_rows(fares_sql.LEAST_SQUARES_FARES, data_dir)
    predictions = fares.fare_model(spark, data_dir).collect()
    assert sorted(row[0] for row in predictions) == sorted(row[0] for row in baseline)
    assert all(math.isfinite(row.predicted_fare) for row in predictions)
    model_error, baseline_error = (
        sum(
            abs(fare - predicted_fare)
            for _, fare, predicted_fare in rows
            if fare is not None
        )
        for rows in (predictions, baseline)
    )
    assert model_error <= 1.001 * baseline_error


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    expected = Counter(collect_sql_rows(writes_sql.INCOMING_KEYS, data_dir))
    actual = collect_rows(writes.key_prefilter(spark, data_dir))
    mismatches = actual - expected
    assert sorted(row[:2] for row in actual.elements()) == sorted(
        row[:2] for row in expected
    )
    assert mismatches.total() <= 3 and all(
        maybe_stored for _, _, maybe_stored in mismatches
    )


def test_partition_folders_round_trip(spark, data_dir):
    fare_sums = {
        row[:4]: row[4]
        for row in collect_sql_rows(writes_sql.PARTITION_SUMMARIES, data_dir)
    }
    rows = writes.write_bounded_partition_folders(spark, data_dir).collect()
    assert {row[:4]: row.fare_sum for row in rows} == pytest.approx(fare_sums)
    assert all(0 < row.file_count <= row.row_count for row in rows)
    assert all(row.largest_file_bytes <= SMALL_FILE_BYTES for row in rows)


def test_every_host_gets_one_anomaly_rank(spark, data_dir):
    rows = fleet.host_anomaly_scores(spark, data_dir).orderBy("anomaly_rank").collect()
    assert sorted(row[:1] for row in rows) == sorted(
        collect_sql_rows(fleet_sql.KNOWN_HOSTS, data_dir)
    )
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: -row.anomaly_score)


def test_injected_outlier_host_ranks_first(spark, tmp_path):
    envelopes = []
    for host_index in range(30):
        os_name = "homemade" if host_index == 17 else "usual"
        envelopes.append(
            make_snapshot_envelope(
                SYSTEM_QUERY,
                f"h{host_index}",
                1,
                {"cpu_brand": f"brand{host_index % 2}"},
            )
        )
        envelopes.append(
            make_snapshot_envelope(
                OS_QUERY, f"h{host_index}", 1, {"name": os_name, "version": "1"}
            )
        )
    data_dir = write_data_sets(
        tmp_path, messages=[make_message(*entry) for entry in enumerate(envelopes)]
    )
    top_ranked_df = fleet.host_anomaly_scores(spark, data_dir).filter(
        "anomaly_rank = 1"
    )
    assert collect_rows(top_ranked_df, "host_id", "top_feature") == {
        ("h17", "operating_system"): 1
    }


def test_inventory_refresh_is_idempotent(spark, tmp_path):
    inventory = KeyedTable(spark, str(tmp_path), packages.INVENTORY_SPEC)
    schema = "host_id string, pkg_name string, pkg_arch string, pkg_version string, unix_time bigint"
    inventory.load(
        create_df(
            spark,
            f"{schema}, origin string",
            [("h", "uninstalled", "", "", 1, "stored")],
        )
    )
    message = make_message(
        0, make_snapshot_envelope(PACKAGES_QUERY, "h", 2, {"name": "installed"})
    )
    for expected in ({("uninstalled", "D"): 1, ("installed", "U"): 1}, {}):
        previous_instant = inventory.last_instant
        packages.refresh_inventory(
            inventory, create_df(spark, MESSAGES.columns, [message.values()])
        )
        assert (
            collect_rows(inventory.incremental(previous_instant), "pkg_name", OP)
            == expected
        )

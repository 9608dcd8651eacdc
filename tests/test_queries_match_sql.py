"""Check that every query expressible in SQL exactly matches its DuckDB reference result."""

import re

import pytest

from tests.conftest import SIZES, force_plans_for_size
from tests.support import assert_matches_sql, get_physical_plan
from tideledger.plans import (
    delivery,
    delivery_sql,
    erasure,
    erasure_sql,
    feed,
    feed_sql,
    fleet,
    fleet_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    ingested,
    ingested_sql,
    messages,
    messages_sql,
    packages,
    packages_sql,
    streams,
    streams_sql,
    writes,
    writes_sql,
)

REFERENCE_SQL_BY_QUERY = {
    ingest.ingest_event_stream: ingest_sql.LATEST_EVENTS,
    ingest.ingest_snapshot_stream: ingest_sql.LATEST_SNAPSHOTS,
    ingest.ingest_all_payload_rows: ingest_sql.ALL_PAYLOAD_ROWS,
    ingest.ingest_merge_on_read: ingest_sql.LATEST_HOST_ITEMS,
    ingest.ingest_restart_from_checkpoint: ingest_sql.STORED_MESSAGE_COUNTS,
    ingest.ingest_replay_into_devices: ingest_sql.UPDATED_DEVICES,
    ingest.ingest_from_live_broker: ingest_sql.STORED_MESSAGE_COUNTS,
    ingested.ingest_then_read_history: ingested_sql.PAST_CHANGED_AND_PRESENT_REPORTS,
    ingested.ingest_then_read_typed: ingested_sql.TYPED_FIELD_TOTALS,
    ingested.ingest_then_catalog_sql: ingested_sql.PACKAGES_PER_RELEASE,
    ingested.reprocess_quarantine: ingested_sql.REPAIRED_MESSAGES,
    streams.stream_route_metrics: streams_sql.ROUTE_TOTALS,
    streams.stream_latest_per_host: streams_sql.LATEST_REPORTS,
    streams.stream_hourly_counts: streams_sql.HOURLY_COUNTS,
    streams.stream_host_sessions: streams_sql.HOST_SESSIONS,
    streams.stream_hardware_changes: streams_sql.HARDWARE_CHANGES,
    streams.stream_join_hardware_os: streams_sql.HARDWARE_OS_PAIRS,
    streams.stream_apply_trip_log: streams_sql.REPLICATED_TRIPS,
    messages.normalize_messages: messages_sql.NORMALIZED_MESSAGES,
    messages.routing_audit: messages_sql.ROUTING_AUDIT,
    messages.parse_envelopes: messages_sql.PARSED_ENVELOPES,
    messages.quarantine_messages: messages_sql.QUARANTINED_MESSAGES,
    messages.flatten_system_info: messages_sql.SYSTEM_INFO_ROWS,
    messages.explode_package_snapshots: messages_sql.PACKAGE_ROWS,
    messages.number_messages: messages_sql.NUMBERED_MESSAGES,
    messages.offset_gaps: messages_sql.OFFSET_GAPS,
    delivery.schedule_gaps: delivery_sql.SCHEDULE_GAPS,
    delivery.late_reports_by_host: delivery_sql.LATE_REPORTS,
    fleet.current_host_inventory: fleet_sql.HOST_INVENTORY,
    fleet.cpu_brand_census_as_of: fleet_sql.CPU_BRAND_CENSUS,
    fleet.os_daily_census: fleet_sql.OS_DAILY_CENSUS,
    fleet.silent_hosts: fleet_sql.SILENT_HOSTS,
    fleet.cloned_host_ids: fleet_sql.CLONED_HOST_IDS,
    fleet.link_host_identities: fleet_sql.LINKED_HOST_IDENTITIES,
    packages.refresh_host_packages: packages_sql.REFRESHED_HOST_PACKAGES,
    packages.package_changes: packages_sql.PACKAGE_CHANGES,
    packages.package_version_spread: packages_sql.PACKAGE_VERSION_SPREAD,
    packages.similar_hosts: packages_sql.SIMILAR_HOSTS,
    feed.preview_feed_fares: feed_sql.HIGH_FEED_FARES,
    feed.trips_bootstrap_load: feed_sql.FIRST_BATCH_TRIPS,
    feed.trips_load_and_update: feed_sql.LOADED_TRIPS,
    feed.trips_write_then_read_history: feed_sql.PAST_AND_CHANGED_TRIPS,
    feed.load_json_line_files: feed_sql.DELIVERY_RECONCILIATION,
    feed.upsert_with_new_columns: feed_sql.TRIPS_WITH_NEW_COLUMNS,
    writes.precombine_updates: writes_sql.PRECOMBINED_UPDATES,
    writes.tag_incoming_records: writes_sql.TAGGED_RECORDS,
    writes.upsert_copy_on_write: writes_sql.UPSERTED_TRIPS,
    writes.upsert_merge_on_read: writes_sql.MERGED_AND_BASE_TRIPS,
    writes.upsert_global_key: writes_sql.GLOBALLY_UPSERTED_TRIPS,
    writes.upsert_newest_ts_wins: writes_sql.NEWEST_TRIPS,
    writes.insert_unique_keys: writes_sql.TRIPS_WITH_INSERTS,
    writes.delete_by_key: writes_sql.TRIPS_AFTER_DELETES,
    history.snapshot_read: history_sql.CURRENT_TRIPS,
    history.snapshot_sql_fare_filter: history_sql.HIGH_FARES,
    history.snapshot_as_of: history_sql.PAST_TRIPS,
    history.incremental_read: history_sql.CHANGED_TRIPS,
    history.list_commits: history_sql.OLDEST_COMMITS,
    history.latest_commit_pull: history_sql.LATEST_HIGH_FARES,
    history.change_feed: history_sql.CHANGE_FEED,
    history.commit_statistics: history_sql.COMMIT_STATISTICS,
    history.version_intervals: history_sql.VERSION_INTERVALS,
    history.point_in_time_lookup: history_sql.TRIPS_AT_REQUEST_TIME,
    history.stale_overwrite_audit: history_sql.STALE_OVERWRITES,
    history.duplicate_record_keys: history_sql.DUPLICATE_RECORD_KEYS,
    history.daily_snapshot_totals: history_sql.DAILY_SNAPSHOT_TOTALS,
    history.hot_record_keys: history_sql.HOT_RECORD_KEYS,
    erasure.erase_riders_from_history: erasure_sql.HISTORY_WITHOUT_RIDERS,
    erasure.erase_hosts: erasure_sql.ERASED_HOST_ROWS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, chosen_size, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], data_dir)
    assert not re.search(
        "Cartesian|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingest_restart_from_checkpoint,
        streams.stream_host_sessions,
        streams.stream_hardware_changes,
        streams.stream_join_hardware_os,
    ],
    ids=lambda query: query.__name__,
)
def test_table_maintenance_after_every_batch_preserves_results(
    spark, data_dir, monkeypatch, query
):
    monkeypatch.setattr("tideledger.streaming.job.COMPACT_EVERY", 1)
    monkeypatch.setattr("tideledger.streaming.job.RETAIN_COMMITS", 2)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("size", SIZES[1:])
@pytest.mark.parametrize(
    "query",
    [query for query in REFERENCE_SQL_BY_QUERY if query.__module__ == writes.__name__],
    ids=lambda q: q.__name__,
)
def test_writes_match_reference_sql_with_large_table_plans(
    spark, data_dir, monkeypatch, query, size
):
    with force_plans_for_size(size, spark, monkeypatch):
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

QUERY_PREFIX = "pack_system-snapshot_some_query"
TRIP_VALUES = "ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare"
TRIP = f"partitionpath, uuid, {TRIP_VALUES}"

ENVELOPES = f"""
names AS (SELECT '{QUERY_PREFIX}' || n AS query_name FROM range(1, 5) AS numbers(n)),
delivered AS (
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS doc
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
               try(decode(msg_value)) AS text
        FROM messages
    )
),
envelopes AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM delivered),
opened AS (
    SELECT *, doc ->> 'name' AS query_name, doc ->> 'hostIdentifier' AS host_id,
           CASE WHEN regexp_full_match(doc ->> 'unixTime', '[0-9]{{1,10}}')
                THEN (doc ->> 'unixTime')::BIGINT END AS unix_time,
           CASE WHEN json_type(doc, '$.columns') = 'OBJECT' THEN [doc -> 'columns']
                WHEN json_type(doc, '$.snapshot') = 'ARRAY' THEN json_extract(doc, '$.snapshot[*]')
                ELSE [] END AS elements,
           list_filter(elements, lambda element: json_type(element) = 'OBJECT') AS objects
    FROM envelopes
)"""

REPORTS = f"""{ENVELOPES},
reports AS (
    SELECT msg_partition, msg_offset, msg_timestamp, query_name, host_id, unix_time,
           right(query_name, 1) AS query_no, elements, objects[1] AS first_row,
           len(objects) AS row_count, json_type(doc, '$.columns') = 'OBJECT' AS is_event,
           sha256(msg_value) AS value_sha256
    FROM opened
    WHERE query_name IN (FROM names) AND host_id <> '' AND unix_time IS NOT NULL AND len(objects) > 0
),
payload_rows AS (
    SELECT * FROM (
        SELECT * EXCLUDE (elements, first_row, value_sha256), unnest(elements) AS payload,
               (generate_subscripts(elements, 1) - 1)::INT AS pos
        FROM reports
    )
    WHERE json_type(payload) = 'OBJECT'
),
payload_values AS (
    SELECT payload_rows.* EXCLUDE (payload), member.key AS field, member.type AS json_type,
           member.value ->> '$' AS text
    FROM payload_rows, json_each(payload) AS member
)"""

WIDENED_TYPE = """
CASE WHEN count(*) FILTER (json_type <> 'NULL') = 0 THEN 'string'
     WHEN bool_and(json_type = 'NULL' OR json_type LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL)
         THEN 'bigint'
     WHEN bool_and(json_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
     WHEN bool_and(json_type IN ('NULL', 'BOOLEAN')) THEN 'boolean'
     WHEN bool_and(json_type IN ('NULL', 'OBJECT')) THEN 'struct'
     WHEN bool_and(json_type IN ('NULL', 'ARRAY')) THEN 'array'
     ELSE 'string' END"""

LAST_VERSION = """
row_number() OVER (
    PARTITION BY partitionpath, uuid
    ORDER BY commit_time DESC, ts DESC NULLS LAST, change_id DESC NULLS LAST
) = 1"""

VERSIONS = f"""
versions AS (
    SELECT {TRIP}, commit_time, 'U' AS op, NULL::BIGINT AS change_id FROM trips
    UNION
    SELECT {TRIP}, commit_time, op, change_id FROM trip_log
),
last_versions AS (SELECT * FROM versions QUALIFY {LAST_VERSION}),
current_rows AS (SELECT * FROM last_versions WHERE op <> 'D'),
past_rows AS (
    SELECT * FROM versions WHERE commit_time <= '20211124091108' QUALIFY {LAST_VERSION} AND op <> 'D'
),
effective AS (
    SELECT DISTINCT ON (partitionpath, uuid, commit_time) * FROM versions
    ORDER BY ts DESC NULLS LAST, change_id DESC NULLS LAST
)"""

LATEST_RUNS = """
entries AS (
    SELECT DISTINCT host_id, unix_time, pkg_name, coalesce(pkg_arch, '') AS pkg_arch,
           coalesce(pkg_version, '') AS pkg_version
    FROM package_history
    WHERE pkg_name <> ''
),
installed AS (SELECT * FROM entries QUALIFY unix_time = max(unix_time) OVER (PARTITION BY host_id))"""

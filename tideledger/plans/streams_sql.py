"""DuckDB reference queries for :mod:`tideledger.plans.streams`."""

from tideledger.plans.shared_sql import ENVELOPES, REPORTS, VERSIONS

ROUTE_TOTALS = f"""
WITH {ENVELOPES}
SELECT coalesce(query_name, 'unrouted') AS route, count(*) AS row_count,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS byte_count,
       min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival
FROM delivered LEFT JOIN names ON query_name = (doc ->> 'name')
GROUP BY ALL
"""

LATEST_REPORTS = f"""
WITH {REPORTS}
SELECT DISTINCT ON (host_id, query_name) host_id, query_name, unix_time, msg_partition, msg_offset,
       msg_timestamp, row_count::INT AS payload_rows
FROM reports
ORDER BY unix_time DESC, msg_partition DESC, msg_offset DESC
"""

REPORT_COPIES = f"""
WITH {REPORTS}
SELECT value_sha256, query_name, host_id, unix_time, msg_partition, msg_offset FROM reports
"""

HOURLY_COUNTS = f"""
WITH {REPORTS}
SELECT date_trunc('hour', make_timestamp(unix_time * 1000000)) AS window_start, query_name,
       count(*) AS report_count, count(DISTINCT host_id) AS host_count,
       sum(row_count)::BIGINT AS payload_rows
FROM reports
GROUP BY ALL
"""

HOST_SESSIONS = f"""
WITH {REPORTS},
steps AS (
    SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY host_id ORDER BY unix_time) AS pause
    FROM reports
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY host_id ORDER BY unix_time) AS session_no
    FROM steps
)
SELECT host_id, min(unix_time) AS session_start, max(unix_time) AS session_end,
       count(*) AS report_count, count(DISTINCT query_name)::INT AS query_count
FROM numbered
GROUP BY host_id, session_no
"""

HARDWARE_CHANGES = f"""
WITH {REPORTS},
steps AS (
    SELECT *, lag(first_row) OVER (
        PARTITION BY host_id ORDER BY unix_time, msg_partition, msg_offset
    ) AS previous_row
    FROM reports
    WHERE query_no = '1'
)
SELECT msg_partition, msg_offset, field, host_id, unix_time, previous_row ->> field AS old_value,
       first_row ->> field AS new_value
FROM steps, unnest(
    ['board_version', 'computer_name', 'cpu_brand', 'cpu_logical_cores', 'cpu_microcode']
) AS watched(field)
WHERE previous_row IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

HARDWARE_OS_PAIRS = f"""
WITH {REPORTS}
SELECT DISTINCT ON (system.msg_partition, system.msg_offset) system.msg_partition, system.msg_offset,
       system.host_id, system.unix_time, system.first_row ->> 'cpu_brand' AS cpu_brand,
       os.unix_time AS os_time, os.first_row ->> 'name' AS os_name,
       os.first_row ->> 'version' AS os_version
FROM (FROM reports WHERE query_no = '1') AS system
LEFT JOIN (FROM reports WHERE query_no = '3') AS os
    ON os.host_id = system.host_id AND os.unix_time BETWEEN system.unix_time - 60 AND system.unix_time
ORDER BY os.unix_time DESC, os.msg_partition DESC, os.msg_offset DESC
"""

REPLICATED_TRIPS = f"""
WITH {VERSIONS}
SELECT partitionpath, uuid, commit_time, change_id, ts, rider, driver, fare, op = 'D' AS deleted
FROM last_versions
"""

"""DuckDB SQL equivalents of the plans in :mod:`tideledger.plans.fleet`."""

from string import ascii_lowercase, ascii_uppercase

from tideledger.plans.shared_sql import REPORTS

KNOWN_HOSTS = f"""
WITH {REPORTS}
SELECT host_id FROM reports
UNION SELECT host_id FROM devices
UNION SELECT host_id FROM package_history WHERE pkg_name <> ''
"""

HOST_INVENTORY = f"""
WITH {REPORTS},
latest AS (
    SELECT DISTINCT ON (host_id, query_no) * FROM reports
    ORDER BY unix_time DESC, msg_partition DESC, msg_offset DESC
),
package_counts AS (
    SELECT host_id, count(DISTINCT nullif(payload ->> 'name', '')) AS package_count
    FROM payload_rows SEMI JOIN latest USING (host_id, query_no, unix_time)
    WHERE query_no = '4'
    GROUP BY host_id
)
SELECT host_id, max(unix_time) AS last_seen,
       max(first_row ->> 'computer_name') FILTER (query_no = '1') AS computer_name,
       max(first_row ->> 'cpu_brand') FILTER (query_no = '1') AS cpu_brand,
       max(first_row ->> 'local_timezone') FILTER (query_no = '2') AS local_timezone,
       max(first_row ->> 'name') FILTER (query_no = '3') AS os_name,
       max(first_row ->> 'version') FILTER (query_no = '3') AS os_version,
       max(package_count) AS package_count
FROM latest LEFT JOIN package_counts USING (host_id)
GROUP BY host_id
"""

CPU_BRAND_CENSUS = f"""
WITH {REPORTS},
reported AS (
    SELECT DISTINCT ON (host_id) host_id, first_row ->> 'cpu_brand' AS brand,
           first_row ->> 'cpu_logical_cores' AS cores
    FROM reports
    WHERE query_no = '1' AND msg_timestamp <= TIMESTAMP '2021-11-24 09:11:08'
    ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
),
states AS (
    FROM reported
    UNION ALL
    SELECT host_id, cpu_brand, cpu_logical_cores FROM devices ANTI JOIN reported USING (host_id)
)
SELECT coalesce(
           nullif(translate(trim(brand, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), ''),
           '(unknown)'
       ) AS cpu_brand,
       count(*) AS host_count,
       sum(if(regexp_full_match(cores, '[0-9]{{1,9}}'), cores, '0')::BIGINT)::BIGINT AS logical_cores
FROM states
GROUP BY ALL
"""

OS_DAILY_CENSUS = f"""
WITH {REPORTS},
arrivals AS (SELECT *, msg_timestamp::DATE AS day FROM reports WHERE query_no = '3'),
states AS (
    SELECT DISTINCT ON (census_day, host_id) census_day, first_row
    FROM (SELECT DISTINCT day AS census_day FROM arrivals) JOIN arrivals ON day <= census_day
    ORDER BY unix_time DESC, msg_partition DESC, msg_offset DESC
)
SELECT census_day, coalesce(nullif(first_row ->> 'name', ''), '(unknown)') AS os_name,
       coalesce(nullif(first_row ->> 'version', ''), '(unknown)') AS os_version,
       count(*) AS host_count
FROM states
GROUP BY ALL
"""

SILENT_HOSTS = f"""
WITH {REPORTS}
SELECT host_id, host_id IN (SELECT host_id FROM devices) AS in_devices,
       count(msg_timestamp) AS report_count, max(msg_timestamp) AS last_arrival,
       CASE WHEN last_arrival IS NULL THEN 'never_heard'
            WHEN last_arrival + INTERVAL 24 HOUR < (SELECT max(msg_timestamp) FROM delivered)
                THEN 'silent'
            ELSE 'active' END AS status
FROM (SELECT host_id, msg_timestamp FROM reports UNION ALL SELECT host_id, NULL FROM devices)
GROUP BY host_id
"""

CLONED_HOST_IDS = f"""
WITH {REPORTS},
sightings AS (
    SELECT host_id, nullif(first_row ->> 'hardware_serial', '') AS serial,
           nullif(first_row ->> 'computer_name', '') AS name,
           count(serial) OVER (PARTITION BY host_id, serial) AS serial_reports
    FROM reports
    WHERE query_no = '1'
)
SELECT host_id, count(DISTINCT serial) AS serial_count, count(DISTINCT name) AS name_count,
       count(*) AS report_count, first(serial ORDER BY serial_reports DESC, serial) AS top_serial
FROM sightings
GROUP BY host_id
HAVING serial_count >= 2
"""

LINKED_HOST_IDENTITIES = f"""
WITH RECURSIVE {REPORTS},
sightings AS (
    SELECT host_id, hardware_serial AS serial, computer_name AS name FROM devices
    UNION
    SELECT host_id, payload ->> 'hardware_serial', payload ->> 'computer_name'
    FROM payload_rows WHERE query_no = '1'
),
links AS (
    SELECT a.host_id, b.host_id AS other FROM sightings a JOIN sightings b USING (serial)
    WHERE serial <> ''
    UNION
    SELECT a.host_id, b.host_id FROM sightings a JOIN sightings b USING (name) WHERE name <> ''
),
reachable(host_id, other) AS (
    SELECT host_id, host_id FROM sightings
    UNION
    SELECT reachable.host_id, links.other FROM reachable JOIN links ON reachable.other = links.host_id
)
SELECT host_id, min(other) AS machine_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY host_id
"""

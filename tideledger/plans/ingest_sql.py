"""DuckDB SQL equivalents of the plans in :mod:`tideledger.plans.ingest`."""

from tideledger.plans.shared_sql import ENVELOPES, REPORTS

_EVENT_FIELDS = (
    "unix_time",
    "datetime",
    "weekday",
    "local_timezone",
    "cpu_brand",
    "name",
    "version",
)
_SNAPSHOT_FIELDS = (
    "cpu_brand",
    "board_version",
    "unix_time",
    "name",
    "version",
    "build",
)
_HARDWARE = (
    "board_version",
    "computer_name",
    "cpu_brand",
    "cpu_logical_cores",
    "cpu_microcode",
    "hardware_serial",
)


def _format_fields(template: str, fields: tuple[str, ...]) -> str:
    return ", ".join(template.format(field) for field in fields)


LATEST_EVENTS = f"""
WITH {ENVELOPES}
SELECT DISTINCT ON (record_key) doc ->> '$.columns.timestamp' AS record_key,
       {_format_fields("doc ->> '$.columns.{0}' AS {0}", _EVENT_FIELDS)}
FROM envelopes
WHERE record_key <> '' AND EXISTS (FROM names WHERE text LIKE '%' || query_name || '%')
ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
"""

LATEST_SNAPSHOTS = f"""
WITH {ENVELOPES}
SELECT DISTINCT ON (names.query_name, msg_timestamp) names.query_name, msg_timestamp, msg_partition,
       msg_offset, decode(msg_key) AS msg_key,
       {_format_fields("if((objects[1] ->> '{0}') = '', 'temp', objects[1] ->> '{0}') AS {0}", _SNAPSHOT_FIELDS)}
FROM opened JOIN names ON text LIKE '%' || names.query_name || '%'
WHERE len(objects) > 0
ORDER BY msg_partition DESC, msg_offset DESC
"""

ALL_PAYLOAD_ROWS = f"""
WITH {REPORTS}
SELECT msg_partition, msg_offset, pos, query_name, host_id, unix_time,
       len(list_filter(json_type(payload, '$.*'), lambda kind: kind <> 'NULL'))::INT AS field_count,
       payload ->> ['computer_name', 'datetime', 'name', 'name'][query_no::INT] AS label
FROM payload_rows
"""

LATEST_HOST_ITEMS = f"""
WITH {REPORTS}
SELECT DISTINCT ON (query_name, host_id, item) query_name, host_id,
       if(query_no = '4', concat(payload ->> 'name', ':', payload ->> 'arch'), '') AS item,
       msg_partition, msg_offset, unix_time, payload ->> 'version' AS version
FROM payload_rows
ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC, pos DESC
"""

STORED_MESSAGE_COUNTS = f"""
WITH {REPORTS}
SELECT msg_partition, coalesce(query_name, 'quarantine') AS destination, count(*) AS message_count,
       sum(coalesce(reports.row_count, 1))::BIGINT AS row_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM envelopes LEFT JOIN reports USING (msg_partition, msg_offset)
GROUP BY ALL
"""

UPDATED_DEVICES = f"""
WITH {REPORTS},
reported AS (
    SELECT DISTINCT ON (host_id) host_id, unix_time, {_format_fields("first_row ->> '{0}' AS {0}", _HARDWARE)},
           'stream' AS origin
    FROM reports
    WHERE query_no = '1'
    ORDER BY unix_time DESC, msg_partition DESC, msg_offset DESC
)
SELECT DISTINCT ON (host_id) *
FROM (FROM reported UNION ALL BY NAME SELECT *, 'stored' AS origin FROM devices)
ORDER BY unix_time DESC, origin = 'stream' DESC
"""

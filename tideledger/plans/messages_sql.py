"""DuckDB reference queries for :mod:`tideledger.plans.messages`."""

from tideledger.plans.shared_sql import ENVELOPES, REPORTS

NORMALIZED_MESSAGES = """
SELECT decode(msg_key) AS key, decode(msg_value) AS value, topic, msg_partition AS "partition",
       msg_offset AS "offset", make_timestamp(epoch_us(msg_timestamp))::VARCHAR AS "timestamp"
FROM messages
"""

ROUTING_AUDIT = f"""
WITH {ENVELOPES},
matches AS (
    SELECT query_name, coalesce(text LIKE '%' || query_name || '%', false) AS loose,
           coalesce((doc ->> 'name') = query_name, false) AS exact,
           count(*) FILTER (loose) OVER (PARTITION BY msg_partition, msg_offset) AS loose_names
    FROM names LEFT JOIN envelopes ON true
)
SELECT query_name, count(*) FILTER (loose) AS loose_count, count(*) FILTER (exact) AS exact_count,
       count(*) FILTER (loose AND NOT exact) AS misrouted_count,
       count(*) FILTER (loose AND loose_names > 1) AS shared_count
FROM matches
GROUP BY query_name
"""

# When serializing JSON, Spark writes characters above U+FFFF as escaped surrogate pairs.
_COLUMNS_TEXT = r"""
if(json_type(doc, '$.columns') = 'VARCHAR', doc ->> 'columns', array_to_string(list_transform(
    string_split(doc ->> 'columns', ''),
    lambda c: if(unicode(c) < 65536, c,
                 printf('\u%04X\u%04X', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)))
), ''))"""

PARSED_ENVELOPES = f"""
WITH {ENVELOPES}
SELECT msg_partition, msg_offset, doc ->> 'name' AS name, doc ->> 'hostIdentifier' AS host_identifier,
       doc ->> 'calendarTime' AS calendar_time, doc ->> 'unixTime' AS unix_time,
       doc ->> 'epoch' AS epoch, doc ->> 'counter' AS counter, {_COLUMNS_TEXT} AS columns_json,
       doc ->> 'action' AS action
FROM envelopes
"""

QUARANTINED_MESSAGES = f"""
WITH {ENVELOPES}
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN coalesce(query_name, '') NOT IN (FROM names) THEN 'unknown_name'
            WHEN coalesce(host_id, '') = '' THEN 'no_host'
            WHEN unix_time IS NULL THEN 'bad_time'
            WHEN len(objects) = 0 THEN 'no_payload' END AS reason,
       coalesce(octet_length(msg_value), 0) AS byte_count
FROM opened
WHERE reason IS NOT NULL
"""

SYSTEM_INFO_ROWS = f"""
WITH {REPORTS}
SELECT msg_partition, msg_offset, pos, msg_timestamp, host_id, unix_time,
       payload ->> 'computer_name' AS computer_name, payload ->> 'cpu_brand' AS cpu_brand,
       payload ->> 'board_version' AS board_version, payload ->> 'cpu_microcode' AS cpu_microcode,
       try_cast(regexp_extract(payload ->> 'cpu_logical_cores', '^[0-9]{{1,18}}$') AS BIGINT)
           AS cpu_logical_cores,
       try_cast(regexp_extract(payload ->> 'physical_memory', '^[0-9]{{1,18}}$') AS BIGINT)
           AS physical_memory,
       payload ->> 'key' AS payload_key, payload ->> 'value' AS payload_value,
       payload ->> 'offset' AS payload_offset, payload ->> 'timestamp' AS payload_timestamp
FROM payload_rows
WHERE query_no = '1'
"""

PACKAGE_ROWS = f"""
WITH {REPORTS}
SELECT msg_partition, msg_offset, pos, host_id, unix_time, payload ->> 'name' AS pkg_name,
       payload ->> 'version' AS pkg_version, payload ->> 'arch' AS pkg_arch,
       payload ->> 'section' AS pkg_section,
       try_cast(regexp_extract(payload ->> 'size', '^[0-9]{{1,18}}$') AS BIGINT) AS pkg_size
FROM payload_rows
WHERE query_no = '4'
"""

PAYLOAD_MEMBERS = f"""
WITH {REPORTS}
SELECT query_name, msg_partition, msg_offset, pos,
       (SELECT list([key, type, value ->> '$']) FROM json_each(payload)) AS members
FROM payload_rows
ORDER BY msg_timestamp, msg_partition, msg_offset, pos
"""

NUMBERED_MESSAGES = """
SELECT msg_partition, msg_offset,
       row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset) - 1 AS row_id
FROM (SELECT DISTINCT msg_timestamp, msg_partition, msg_offset FROM messages)
"""

OFFSET_GAPS = """
SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(arrival) OVER by_offset AS time_before, arrival AS time_after
FROM (
    SELECT DISTINCT msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS arrival
    FROM messages
)
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

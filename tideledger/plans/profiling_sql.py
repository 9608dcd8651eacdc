"""DuckDB reference queries for :mod:`tideledger.plans.profiling`."""

from tideledger.plans.shared_sql import ENVELOPES, REPORTS, WIDENED_TYPE

ENVELOPE_KEY_CENSUS = f"""
WITH {ENVELOPES}
SELECT coalesce(doc ->> 'name', '(none)') AS envelope_name, entry.key AS member,
       count(*) AS message_count, count(*) FILTER (entry.type = 'NULL') AS null_count,
       entry.key IN ('name', 'hostIdentifier', 'calendarTime', 'unixTime', 'epoch', 'counter',
                     'columns', 'action') AS declared
FROM envelopes, json_each(doc) AS entry
GROUP BY ALL
"""

PAYLOAD_SCHEMAS = f"""
WITH {REPORTS}
SELECT query_name, field, {WIDENED_TYPE} AS data_type, count(*) AS row_count,
       count(*) FILTER (json_type = 'NULL') AS null_count
FROM payload_values
GROUP BY query_name, field
"""

TRIP_SCHEMA = f"""
WITH RECURSIVE nodes AS (
    SELECT batch_time, NULL::VARCHAR AS field_path, try_cast(json_text AS JSON) AS node FROM trip_feed
    UNION ALL
    SELECT batch_time, concat_ws('.', field_path, entry.key), entry.value
    FROM (SELECT * FROM nodes WHERE json_type(node) = 'OBJECT'), json_each(node) AS entry
)
SELECT field_path, {WIDENED_TYPE} AS data_type, count(*) AS line_count,
       min(batch_time) AS first_batch
FROM (SELECT *, json_type(node) AS json_type, node ->> '$' AS text FROM nodes)
WHERE field_path IS NOT NULL
GROUP BY field_path
"""

FIRST_ROW_SCHEMA_LOSS = f"""
WITH {REPORTS},
batch_schemas AS (
    SELECT query_name, date_trunc('hour', msg_timestamp) AS batch_hour,
           first(json_keys(first_row) ORDER BY msg_timestamp, msg_partition, msg_offset) AS fields
    FROM reports
    WHERE is_event
    GROUP BY ALL
)
SELECT query_name, batch_hour, field, count(*) AS lost_values, len(fields)::INT AS schema_fields
FROM (SELECT *, date_trunc('hour', msg_timestamp) AS batch_hour FROM payload_values WHERE is_event)
JOIN batch_schemas USING (query_name, batch_hour)
WHERE json_type <> 'NULL' AND NOT list_contains(fields, field)
GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
WITH {REPORTS},
days AS (
    SELECT *, lag(drift_day) OVER (PARTITION BY query_name ORDER BY drift_day) AS previous_day
    FROM (SELECT DISTINCT query_name, msg_timestamp::DATE AS drift_day FROM reports)
    QUALIFY previous_day IS NOT NULL
),
daily AS (
    SELECT query_name, msg_timestamp::DATE AS day, field,
           array_to_string(list_sort(list(DISTINCT
               CASE WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN json_type = 'VARCHAR' THEN 'string' ELSE lower(json_type) END)), ',') AS kinds
    FROM payload_values
    GROUP BY 1, 2, 3
),
earlier AS (
    SELECT query_name, drift_day, field, kinds AS old_kinds
    FROM days JOIN daily USING (query_name) WHERE day = previous_day
),
later AS (
    SELECT query_name, drift_day, field, kinds AS new_kinds
    FROM days JOIN daily USING (query_name) WHERE day = drift_day
)
SELECT query_name, drift_day, field,
       CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'dropped'
            ELSE 'retyped' END AS drift,
       old_kinds, new_kinds
FROM earlier FULL JOIN later USING (query_name, drift_day, field)
WHERE old_kinds IS DISTINCT FROM new_kinds
"""

RECORD_KEY_COLLISIONS = f"""
WITH {REPORTS},
keyed AS (
    SELECT query_name,
           unnest(['payload_timestamp', 'message_timestamp', 'host_time', 'partition_offset'])
               AS key_choice,
           unnest([nullif(payload ->> 'timestamp', ''), msg_timestamp::VARCHAR,
                   json_array(host_id, unix_time)::VARCHAR, msg_partition || '/' || msg_offset]) AS key
    FROM payload_rows
)
SELECT query_name, key_choice, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS keyless_rows, count(key) AS key_count,
       row_count - keyless_rows - key_count AS collapsed_rows,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS largest_group
FROM (SELECT *, count(*) AS n FROM keyed GROUP BY ALL)
GROUP BY query_name, key_choice
"""

EXACT_PAYLOAD_PROFILE = f"""
WITH {REPORTS}
SELECT query_name, field, count(*) AS value_count, count(*) FILTER (text = '') AS empty_count,
       max(length(text))::INT AS max_length, count(DISTINCT text) AS distinct_values
FROM payload_values
WHERE json_type IN ('VARCHAR', 'BOOLEAN') OR regexp_full_match(text, '-?[0-9]+')
GROUP BY ALL
"""

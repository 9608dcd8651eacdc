"""DuckDB reference queries for :mod:`tideledger.plans.ingested`."""

from tideledger.plans.shared_sql import REPORTS, WIDENED_TYPE

PAST_CHANGED_AND_PRESENT_REPORTS = f"""
WITH {REPORTS}
SELECT DISTINCT ON (read_kind, host_id) read_kind, host_id, msg_partition, msg_offset, unix_time,
       first_row ->> 'cpu_brand' AS cpu_brand, text AS value
FROM (
    SELECT *, unnest(['now', if(msg_timestamp <= '2021-11-24 09:11:08', 'as_of', 'incremental')]) AS read_kind
    FROM reports JOIN envelopes USING (msg_partition, msg_offset, msg_timestamp)
    WHERE query_no = '1'
)
ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
"""

TYPED_FIELD_TOTALS = rf"""
WITH RECURSIVE {REPORTS},
nested AS (
    SELECT query_name, []::VARCHAR[] AS keys, payload AS content FROM payload_rows
    UNION ALL
    SELECT query_name, list_append(keys, replace(unnest(json_keys(content)), '.', '\.')),
           unnest(json_extract(content, '$.*'))
    FROM nested
    WHERE json_type(content) = 'OBJECT'
),
fields AS (
    SELECT query_name, keys, array_to_string(keys, '.') AS field_path, {WIDENED_TYPE} AS data_type,
           count(*) FILTER (json_type <> 'NULL') AS value_count,
           sum(CASE json_type WHEN 'ARRAY' THEN json_array_length(content)
                              WHEN 'BOOLEAN' THEN (text = 'true')::INT
                              ELSE try_cast(text AS DOUBLE) END) AS total
    FROM (SELECT *, coalesce(json_type(content), 'NULL') AS json_type, content ->> '$' AS text FROM nested)
    WHERE len(keys) > 0
    GROUP BY query_name, keys
)
SELECT * EXCLUDE (keys) REPLACE (if(data_type IN ('string', 'struct'), NULL, total) AS total)
FROM fields ANTI JOIN fields AS around
    ON fields.query_name = around.query_name AND around.data_type <> 'struct'
    AND len(around.keys) < len(fields.keys) AND fields.keys[:len(around.keys)] = around.keys
"""

PACKAGES_PER_RELEASE = f"""
WITH {REPORTS},
releases AS (
    SELECT DISTINCT ON (host_id) host_id, first_row AS os FROM reports WHERE query_no = '3'
    ORDER BY unix_time DESC, msg_partition DESC, msg_offset DESC
),
installed AS (
    FROM payload_rows WHERE query_no = '4' QUALIFY unix_time = max(unix_time) OVER (PARTITION BY host_id)
)
SELECT coalesce(nullif(os ->> 'name', ''), '(unknown)') AS os_name,
       coalesce(nullif(os ->> 'version', ''), '(unknown)') AS os_version, payload ->> 'name' AS pkg_name,
       count(DISTINCT host_id) AS host_count, count(DISTINCT nullif(payload ->> 'version', '')) AS version_count
FROM installed LEFT JOIN releases USING (host_id)
WHERE pkg_name <> ''
GROUP BY ALL
"""

REPAIRED_MESSAGES = f"""
WITH {REPORTS},
repaired AS (
    SELECT msg_partition, msg_offset, names.query_name AS name, len(objects)::INT AS row_count,
           coalesce(nullif(host_id, ''), decode(msg_key)) AS host,
           coalesce(unix_time, floor(epoch(msg_timestamp))::BIGINT) AS clock,
           coalesce(name <> '' AND host <> '' AND clock BETWEEN 0 AND 9999999999 AND row_count > 0, false) AS recovered
    FROM opened ANTI JOIN reports USING (msg_partition, msg_offset)
    LEFT JOIN names ON opened.query_name LIKE names.query_name
)
SELECT msg_partition, msg_offset, recovered, if(recovered, name, NULL) AS query_name,
       if(recovered, host, NULL) AS host_id, if(recovered, clock, NULL) AS unix_time,
       if(recovered, row_count, NULL) AS payload_rows
FROM repaired
"""

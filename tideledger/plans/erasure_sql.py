"""DuckDB reference queries for :mod:`tideledger.plans.erasure`."""

from string import ascii_lowercase, ascii_uppercase

from tideledger.plans.shared_sql import ENVELOPES, TRIP_VALUES, VERSIONS

_TO_UPPER = f"'{ascii_lowercase}', '{ascii_uppercase}'"

HISTORY_WITHOUT_RIDERS = f"""
WITH {VERSIONS},
riders AS (
    SELECT subject_id AS rider FROM delete_requests WHERE subject_kind = 'rider' AND subject_id <> ''
)
SELECT partitionpath, uuid, commit_time, change_id, op, {TRIP_VALUES}, false AS erased
FROM versions ANTI JOIN riders USING (rider)
UNION ALL BY NAME
SELECT partitionpath, uuid, commit_time, change_id, 'D' AS op, ts, true AS erased
FROM versions SEMI JOIN riders USING (rider)
"""

ERASED_HOST_ROWS = f"""
WITH {ENVELOPES},
owned AS (
    SELECT 'messages' AS table_name,
           coalesce(nullif(doc ->> 'hostIdentifier', ''), try(decode(msg_key))) AS owner
    FROM delivered
    UNION ALL SELECT 'devices', host_id FROM devices
    UNION ALL SELECT 'package_history', host_id FROM package_history
),
erased AS (
    SELECT DISTINCT translate(subject_id, {_TO_UPPER}) AS host_id,
           unnest(['messages', 'devices', 'package_history']) AS table_name
    FROM delete_requests
    WHERE subject_kind = 'host' AND subject_id <> ''
)
SELECT host_id, erased.table_name, count(owner) AS rows_removed
FROM erased
LEFT JOIN owned ON owned.table_name = erased.table_name AND translate(owner, {_TO_UPPER}) = host_id
GROUP BY ALL
"""

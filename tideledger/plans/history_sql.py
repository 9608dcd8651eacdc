"""DuckDB SQL equivalents of the plans in :mod:`tideledger.plans.history`."""

from tideledger.plans.shared_sql import LAST_VERSION, TRIP, TRIP_VALUES, VERSIONS

_CHANGED_ROWS = f"""
changed AS (
    SELECT * FROM versions WHERE commit_time > '20211124091108' AND commit_time <= '20211127094632'
    QUALIFY {LAST_VERSION}
)"""

CURRENT_TRIPS = f"""
WITH {VERSIONS}
SELECT partitionpath AS partition_path, uuid AS record_key, commit_time, {TRIP_VALUES}
FROM current_rows
"""

HIGH_FARES = f"WITH {VERSIONS} SELECT fare, begin_lon, begin_lat, ts FROM current_rows WHERE fare > 20"

PAST_TRIPS = f"WITH {VERSIONS} SELECT {TRIP}, commit_time FROM past_rows"

CHANGED_TRIPS = (
    f"WITH {VERSIONS}, {_CHANGED_ROWS} SELECT {TRIP}, commit_time, op FROM changed"
)

OLDEST_COMMITS = f"""
WITH {VERSIONS}
SELECT commit_time, row_number() OVER (ORDER BY commit_time)::INT AS commit_no, count(*) AS live_rows
FROM current_rows
GROUP BY commit_time
QUALIFY commit_no <= 50
"""

LATEST_HIGH_FARES = f"""
WITH {VERSIONS},
second_latest AS (
    SELECT DISTINCT commit_time AS begin_time FROM current_rows ORDER BY 1 DESC LIMIT 1 OFFSET 1
)
SELECT partitionpath, uuid, commit_time, fare, begin_lon, begin_lat, ts, begin_time
FROM current_rows JOIN second_latest ON commit_time > begin_time
WHERE fare > 20
"""

CHANGE_FEED = f"""
WITH {VERSIONS}, {_CHANGED_ROWS}
SELECT partitionpath, uuid,
       CASE WHEN old.op IS NULL THEN 'insert' WHEN new.op IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       changed.commit_time, old.ts AS before_ts, new.ts AS after_ts, old.driver AS before_driver,
       new.driver AS after_driver, old.fare AS before_fare, new.fare AS after_fare
FROM changed
LEFT JOIN past_rows AS old USING (partitionpath, uuid)
LEFT JOIN (FROM changed WHERE op <> 'D') AS new USING (partitionpath, uuid)
WHERE old.op IS NOT NULL OR new.op IS NOT NULL
"""

COMMIT_STATISTICS = f"""
WITH {VERSIONS},
steps AS (
    SELECT commit_time,
           lag(op, 1, 'D') OVER (PARTITION BY partitionpath, uuid ORDER BY commit_time) || op AS step
    FROM effective
),
counts AS (
    SELECT commit_time, count(*) FILTER (step = 'DU') AS inserts,
           count(*) FILTER (step = 'UU') AS updates, count(*) FILTER (step = 'UD') AS deletes,
           count(*) FILTER (step = 'DD') AS void_deletes
    FROM steps
    GROUP BY commit_time
)
SELECT *, sum(inserts - deletes) OVER (ORDER BY commit_time)::BIGINT AS live_rows
FROM (SELECT commit_time, count(*) AS version_count FROM versions GROUP BY commit_time)
JOIN counts USING (commit_time)
"""

VERSION_INTERVALS = f"""
WITH {VERSIONS}
SELECT partitionpath, uuid, commit_time AS valid_from, lead(commit_time) OVER timeline AS valid_to,
       CASE lead(op) OVER timeline WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' END AS ended_by,
       ts, rider, driver, fare
FROM effective
WINDOW timeline AS (PARTITION BY partitionpath, uuid ORDER BY commit_time)
QUALIFY op <> 'D'
"""

TRIPS_AT_REQUEST_TIME = f"""
WITH {VERSIONS}
SELECT request_id, versions.partitionpath, uuid, commit_time, rider, driver, fare
FROM delete_requests AS request
JOIN versions ON uuid = subject_id
WHERE subject_kind = 'trip'
  AND coalesce(request.partitionpath, '') IN ('', versions.partitionpath)
  AND commit_time <= strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d%H%M%S')
QUALIFY op <> 'D' AND row_number() OVER (
    PARTITION BY request_id, versions.partitionpath
    ORDER BY commit_time DESC, ts DESC NULLS LAST, change_id DESC NULLS LAST
) = 1
"""

STALE_OVERWRITES = f"""
WITH {VERSIONS}
SELECT partitionpath, uuid, commit_time, ts, lag(commit_time) OVER timeline AS previous_commit_time,
       lag(ts) OVER timeline AS previous_ts, lead(op) OVER timeline IS NULL AS still_current
FROM effective
WINDOW timeline AS (PARTITION BY partitionpath, uuid ORDER BY commit_time)
QUALIFY op <> 'D' AND lag(op) OVER timeline <> 'D' AND ts < previous_ts
"""

DUPLICATE_RECORD_KEYS = f"""
WITH {VERSIONS}
SELECT uuid, count(*) AS partition_count,
       first(partitionpath ORDER BY commit_time DESC, ts DESC NULLS LAST, partitionpath DESC)
           AS newest_partitionpath,
       max(commit_time) AS newest_commit_time
FROM current_rows
GROUP BY uuid
HAVING partition_count >= 2
"""

DAILY_SNAPSHOT_TOTALS = f"""
WITH {VERSIONS},
day_ends AS (
    SELECT DISTINCT ON (day, partitionpath, uuid) day, partitionpath, op, fare
    FROM (SELECT DISTINCT left(commit_time, 8) AS day FROM versions)
    JOIN effective ON left(commit_time, 8) <= day
    ORDER BY commit_time DESC
)
SELECT strptime(day, '%Y%m%d')::DATE AS commit_day, partitionpath, count(*) AS live_rows,
       sum(coalesce(round(fare * 100)::BIGINT, 0))::BIGINT AS fare_cents
FROM day_ends
WHERE op <> 'D'
GROUP BY ALL
"""

HOT_RECORD_KEYS = """
SELECT partitionpath, uuid, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM trip_log
GROUP BY partitionpath, uuid
QUALIFY 200 * approx_rows >= total_rows
"""

"""DuckDB reference queries for :mod:`tideledger.plans.maintenance`."""

from tideledger.plans.shared_sql import LAST_VERSION, TRIP, TRIP_VALUES, VERSIONS

COMPACTION_BACKLOG = f"""
WITH {VERSIONS}
SELECT partitionpath, count(trips.uuid) AS base_rows,
       count(change_id) FILTER (op = 'U' AND trips.uuid IS NULL) AS pending_inserts,
       count(change_id) FILTER (op = 'U' AND trips.uuid IS NOT NULL) AS pending_updates,
       count(change_id) FILTER (op = 'D' AND trips.uuid IS NOT NULL) AS pending_deletes
FROM last_versions LEFT JOIN trips USING (partitionpath, uuid)
GROUP BY partitionpath
"""

COMPACTED_TRIPS = f"""
WITH {VERSIONS}
SELECT {TRIP}, commit_time, count(*) OVER (PARTITION BY partitionpath, uuid) AS versions_folded
FROM versions
QUALIFY {LAST_VERSION} AND op <> 'D'
"""

RETAINED_VERSIONS = f"""
WITH {VERSIONS},
retained AS (SELECT DISTINCT commit_time FROM versions ORDER BY commit_time DESC LIMIT 4)
SELECT partitionpath, uuid, commit_time, change_id, op, ts, rider, driver, fare, carried
FROM (
    SELECT *, false AS carried FROM versions SEMI JOIN retained USING (commit_time)
    UNION ALL
    SELECT *, true FROM versions ANTI JOIN retained USING (commit_time)
    QUALIFY {LAST_VERSION} AND op <> 'D'
)
"""

COMPENSATING_COMMIT = f"""
WITH {VERSIONS}
SELECT partitionpath, uuid, 'U' AS op, {TRIP_VALUES}
FROM (SELECT {TRIP} FROM past_rows EXCEPT SELECT {TRIP} FROM current_rows)
UNION ALL BY NAME
SELECT partitionpath, uuid, 'D' AS op FROM current_rows ANTI JOIN past_rows USING (partitionpath, uuid)
"""

DRIVER_TOTALS = f"""
WITH {VERSIONS},
both_states AS (
    SELECT driver, coalesce(round(fare * 100)::BIGINT, 0) AS cents, is_now
    FROM (SELECT *, 0 AS is_now FROM past_rows UNION ALL SELECT *, 1 FROM current_rows)
)
SELECT driver, sum(1 - is_now)::BIGINT AS trips_before,
       sum((1 - is_now) * cents)::BIGINT AS cents_before, sum(is_now)::BIGINT AS trips_now,
       sum(is_now * cents)::BIGINT AS cents_now
FROM both_states
WHERE driver IS NOT NULL
GROUP BY driver
"""

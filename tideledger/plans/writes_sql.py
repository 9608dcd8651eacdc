"""DuckDB SQL reference queries for :mod:`tideledger.plans.writes`."""

from tideledger.plans.shared_sql import TRIP, VERSIONS

_BATCH = f"""
batch AS (
    SELECT * REPLACE (coalesce(nullif(partitionpath, ''), 'default') AS partitionpath),
           '20211115030000' AS commit_time
    FROM trip_updates
    WHERE uuid <> ''
),
winners AS (
    SELECT DISTINCT ON (partitionpath, uuid) *,
           count(*) OVER (PARTITION BY partitionpath, uuid) AS candidates
    FROM batch
    ORDER BY ts DESC NULLS LAST, update_id DESC
),
merged AS (
    SELECT {TRIP}, commit_time, true AS from_log FROM winners
    UNION ALL
    SELECT {TRIP}, commit_time, false FROM trips ANTI JOIN winners USING (partitionpath, uuid)
)"""

PRECOMBINED_UPDATES = f"WITH {_BATCH} SELECT {TRIP}, update_id, candidates FROM winners"

TAGGED_RECORDS = f"""
WITH {_BATCH}
SELECT update_id, if(trips.uuid IS NULL, 'insert', 'update') AS tag,
       trips.commit_time AS stored_commit_time,
       (SELECT count(*) FROM trips AS other
        WHERE other.uuid = batch.uuid AND other.partitionpath <> batch.partitionpath)
           AS other_partitions
FROM batch LEFT JOIN trips USING (partitionpath, uuid)
UNION ALL
SELECT update_id, 'reject', NULL, 0 FROM trip_updates WHERE coalesce(uuid, '') = ''
"""

UPSERTED_TRIPS = f"WITH {_BATCH} SELECT * EXCLUDE (from_log) FROM merged"

MERGED_AND_BASE_TRIPS = f"""
WITH {_BATCH}
SELECT merged.*, trips.uuid IS NOT NULL AS in_base, trips.fare AS base_fare
FROM merged LEFT JOIN trips USING (partitionpath, uuid)
"""

GLOBALLY_UPSERTED_TRIPS = f"""
WITH {_BATCH}
SELECT {TRIP}, commit_time,
       EXISTS (FROM trips WHERE trips.uuid = winner.uuid AND trips.partitionpath <> winner.partitionpath)
           AS moved
FROM (SELECT DISTINCT ON (uuid) * FROM batch ORDER BY ts DESC NULLS LAST, update_id DESC) AS winner
UNION ALL
SELECT {TRIP}, commit_time, false FROM trips ANTI JOIN batch USING (uuid)
"""

NEWEST_TRIPS = f"""
WITH {_BATCH},
judged AS (
    SELECT winners.*,
           CASE WHEN trips.uuid IS NULL THEN 'inserted'
                WHEN trips.ts IS NULL OR winners.ts >= trips.ts THEN 'updated'
                ELSE 'stale' END AS outcome
    FROM winners LEFT JOIN trips USING (partitionpath, uuid)
)
SELECT {TRIP}, commit_time, outcome FROM judged WHERE outcome <> 'stale'
UNION ALL
SELECT {TRIP}, commit_time, coalesce(outcome, 'untouched')
FROM trips LEFT JOIN (SELECT partitionpath, uuid, outcome FROM judged) USING (partitionpath, uuid)
WHERE outcome IS DISTINCT FROM 'updated'
"""

TRIPS_WITH_INSERTS = f"""
WITH {_BATCH}
SELECT {TRIP}, commit_time FROM trips
UNION ALL
SELECT {TRIP}, commit_time FROM winners ANTI JOIN trips USING (partitionpath, uuid)
"""

TRIPS_AFTER_DELETES = f"""
SELECT {TRIP}, commit_time
FROM trips
WHERE NOT EXISTS (
    FROM delete_requests AS request
    WHERE subject_kind = 'trip' AND subject_id <> '' AND subject_id = trips.uuid
      AND coalesce(request.partitionpath, '') IN ('', trips.partitionpath)
)
"""

PARTITION_SUMMARIES = """
SELECT partitionpath, count(*) AS row_count, min(uuid) AS min_uuid, max(uuid) AS max_uuid,
       sum(fare) AS fare_sum
FROM trips
GROUP BY partitionpath
"""

INCOMING_KEYS = f"""
WITH {_BATCH}
SELECT partitionpath, uuid, trips.uuid IS NOT NULL AS is_stored
FROM winners LEFT JOIN trips USING (partitionpath, uuid)
"""

LIVE_TRIPS = f"WITH {VERSIONS} SELECT {TRIP}, commit_time FROM current_rows"

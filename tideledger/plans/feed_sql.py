"""DuckDB SQL equivalents of the plans in :mod:`tideledger.plans.feed`."""

from tideledger.plans.shared_sql import TRIP

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
}


def _json_field_sql(path: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ({_JSON_TYPES[sql_type]}) "
        f"THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"
    )


_NUMERIC_FIELDS = ("begin_lat", "begin_lon", "end_lat", "end_lon", "fare", "tip")

_LINES = f"""
lines AS (
    SELECT line_id, batch_time AS commit_time, doc, {_json_field_sql("uuid", "VARCHAR")} AS uuid,
           coalesce(nullif({_json_field_sql("partitionpath", "VARCHAR")}, ''), 'default') AS partitionpath,
           {_json_field_sql("ts", "BIGINT")} AS ts, {_json_field_sql("rider", "VARCHAR")} AS rider,
           {_json_field_sql("driver", "VARCHAR")} AS driver,
           {", ".join(f"{_json_field_sql(name, 'DOUBLE')} AS {name}" for name in _NUMERIC_FIELDS)}
    FROM (SELECT *, try_cast(json_text AS JSON) AS doc FROM trip_feed)
    WHERE uuid <> ''
)"""

_LATEST_LINE = """
row_number() OVER (
    PARTITION BY partitionpath, uuid ORDER BY commit_time DESC, ts DESC NULLS LAST, line_id DESC
) = 1"""

HIGH_FEED_FARES = """
SELECT line_id, batch_time, try_cast(doc ->> 'fare' AS DOUBLE) AS fare,
       try_cast(doc ->> 'begin_lon' AS DOUBLE) AS begin_lon,
       try_cast(doc ->> 'begin_lat' AS DOUBLE) AS begin_lat
FROM (SELECT *, try_cast(json_text AS JSON) AS doc FROM trip_feed)
WHERE fare > 21
"""

FIRST_BATCH_TRIPS = f"""
WITH {_LINES}
SELECT {TRIP}, commit_time
FROM lines
WHERE commit_time = (SELECT min(batch_time) FROM trip_feed)
QUALIFY {_LATEST_LINE}
"""

LOADED_TRIPS = (
    f"WITH {_LINES} SELECT {TRIP}, commit_time FROM lines QUALIFY {_LATEST_LINE}"
)

PAST_AND_CHANGED_TRIPS = f"""
WITH {_LINES}
SELECT 'as_of' AS read_kind, partitionpath, uuid, commit_time, ts, rider, driver, fare
FROM lines WHERE commit_time <= '20211124091108' QUALIFY {_LATEST_LINE}
UNION ALL
SELECT 'incremental', partitionpath, uuid, commit_time, ts, rider, driver, fare
FROM lines WHERE commit_time > '20211124091108' QUALIFY {_LATEST_LINE}
"""

TRIPS_WITH_NEW_COLUMNS = f"""
WITH {_LINES}
SELECT partitionpath, uuid, commit_time, fare, tip,
       CASE WHEN json_type(doc, '$.rating') IN ('VARCHAR', {_JSON_TYPES["DOUBLE"]})
            THEN doc ->> 'rating' END AS rating,
       {_json_field_sql("vehicle.kind", "VARCHAR")} AS vehicle_kind,
       {_json_field_sql("vehicle.seats", "BIGINT")} AS vehicle_seats,
       {_json_field_sql("shared", "BOOLEAN")} AS shared,
       CASE WHEN json_type(doc, '$.stops') = 'ARRAY' THEN json_array_length(doc, '$.stops')::INT END
           AS stop_count
FROM lines
QUALIFY {_LATEST_LINE}
"""

DELIVERY_RECONCILIATION = f"""
WITH delivered AS (
    SELECT * REPLACE (translate(coalesce(json_text, ''), chr(13) || chr(10), '  ') AS json_text) FROM trip_feed
),
{_LINES.replace("FROM trip_feed", "FROM delivered")},
winners AS (
    SELECT DISTINCT ON (commit_time, partitionpath, uuid) commit_time, partitionpath, uuid, fare
    FROM lines JOIN delivered USING (line_id)
    ORDER BY ts DESC NULLS LAST, json_text DESC
),
spans AS (
    SELECT *, lag(commit_time) OVER same_key IS NULL AS is_new, lead(commit_time, 1, 'never') OVER same_key AS ends
    FROM winners
    WINDOW same_key AS (PARTITION BY partitionpath, uuid ORDER BY commit_time)
),
deliveries AS (
    SELECT batch_time, count(*) AS line_count, count(uuid) AS valid
    FROM delivered LEFT JOIN lines USING (line_id)
    GROUP BY ALL
)
SELECT batch_time AS commit_time, line_count, line_count - valid AS rejected,
       valid - count(*) FILTER (spans.commit_time = batch_time) AS outranked,
       count(*) FILTER (spans.commit_time = batch_time AND is_new) AS inserted,
       count(*) FILTER (spans.commit_time = batch_time AND NOT is_new) AS updated,
       count(uuid) AS live_rows, sum(fare) AS fare_sum
FROM deliveries LEFT JOIN spans ON spans.commit_time <= batch_time AND batch_time < ends
GROUP BY batch_time, line_count, valid
"""

"""DuckDB least-squares baseline for :mod:`tideledger.plans.fares`."""

LEAST_SQUARES_FARES = """
WITH tariffs AS (
    SELECT partitionpath, avg(fare) AS mean_fare, avg(distance) AS mean_distance,
           if(min(distance) = max(distance), 0, regr_slope(fare, distance)) AS rate
    FROM (SELECT *, sqrt((end_lat - begin_lat) ^ 2 + (end_lon - begin_lon) ^ 2) AS distance FROM trips)
    WHERE fare + distance IS NOT NULL
    GROUP BY partitionpath
)
SELECT update_id, fare,
       mean_fare + rate * (sqrt((end_lat - begin_lat) ^ 2 + (end_lon - begin_lon) ^ 2) - mean_distance)
           AS predicted_fare
FROM trip_updates JOIN tariffs USING (partitionpath)
WHERE predicted_fare IS NOT NULL
"""

"""Fare prediction for imputing missing fares and validating reported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hypot

from tideledger.operators.models import fit_linear_regressions, predict
from tideledger.sources.datasets import TRIP_UPDATES, TRIPS
from tideledger.sources.trips import COORDINATES


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city linear regression of fare on distance to stored trips, and score incoming trips.

    Trips with missing coordinates, or in a city with no stored fares, are excluded.
    """
    distance = hypot(
        col("end_lat") - col("begin_lat"), col("end_lon") - col("begin_lon")
    )
    has_coordinates = " AND ".join(f"{name} IS NOT NULL" for name in COORDINATES)
    training = (
        TRIPS.read(spark, data_dir).filter(has_coordinates).filter("fare IS NOT NULL")
    )
    models = fit_linear_regressions(training, ["partitionpath"], distance, col("fare"))
    incoming = TRIP_UPDATES.read(spark, data_dir).filter(has_coordinates)
    predictions = predict(
        incoming, models, ["partitionpath"], distance, "predicted_fare"
    )
    return predictions.select("update_id", "fare", "predicted_fare")

"""Simple models that are fitted by aggregation and applied by a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    floor,
    format_string,
    inline,
    lit,
    log,
    log2,
    signum,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tideledger.functions.columns import is_finite
from tideledger.operators.joins import lookup_join

# Feature variance below this threshold is treated as floating-point noise.
_MIN_VARIANCE = 1e-20


def fit_linear_regressions(
    df: DataFrame, by: Sequence[str], feature: Column, target: Column
) -> DataFrame:
    """Fit a least-squares regression of ``target`` on ``feature`` per group, using only finite values.

    If the feature is constant, the slope is zero and the model predicts the target mean.
    """
    is_valid = is_finite(feature) & is_finite(target)
    training_df = df.select(
        *by, when(is_valid, feature).alias("x"), when(is_valid, target).alias("y")
    )
    slope = when(var_pop("x") > _MIN_VARIANCE, covar_pop("x", "y") / var_pop("x"))
    coefficients = {"slope": slope, "mean_feature": avg("x"), "mean_target": avg("y")}
    return training_df.groupBy(*by).agg(
        *[_round_coefficient(value).alias(name) for name, value in coefficients.items()]
    )


def predict(
    df: DataFrame,
    models_df: DataFrame,
    by: Sequence[str],
    feature: Column,
    output_col: str,
) -> DataFrame:
    """Add a finite prediction in ``output_col``, dropping rows whose group has no fitted model."""
    raw_prediction = col("mean_target") + col("slope") * (feature - col("mean_feature"))
    prediction = when(is_finite(raw_prediction), raw_prediction).otherwise(
        col("mean_target")
    )
    return lookup_join(df, models_df, by).select(
        *df.columns, prediction.alias(output_col)
    )


def _round_coefficient(coefficient: Column) -> Column:
    """Round to ten significant digits to mask differences in summation order across tasks."""
    finite_value = when(is_finite(coefficient), coefficient).otherwise(0.0)
    return format_string("%.9e", finite_value).cast("double")


def magnitude_bin(value: Column) -> Column:
    """Return a log-scale histogram bin for a number: its sign times its bit length."""
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("bigint")


def compute_outlier_scores(
    df: DataFrame, id_col: str, features: Mapping[str, Column]
) -> DataFrame:
    """Compute histogram-based outlier scores (Goldstein and Dengel, 2012) over binned ``features``.

    Each feature contributes ``log(largest bin count / bin count)``. ``score`` is the sum of a row's
    contributions, and ``top_feature`` is the largest contributor. Nulls contribute nothing.
    """
    bins = [
        struct(lit(name).alias("feature"), value.cast("string").alias("bin"))
        for name, value in features.items()
    ]
    unpivoted_df = df.select(id_col, inline(array(*bins)))
    histograms_df = (
        unpivoted_df.filter(col("bin").isNotNull()).groupBy("feature", "bin").count()
    )
    max_counts_df = histograms_df.groupBy("feature").agg(
        F.max("count").alias("fullest")
    )
    bin_scores_df = lookup_join(histograms_df, max_counts_df, ["feature"]).select(
        "feature",
        "bin",
        log(col("fullest") / col("count")).cast("decimal(8,6)").alias("surprise"),
    )
    contribution = when(col("surprise") > 0, struct("surprise", "feature"))
    return (
        lookup_join(unpivoted_df, bin_scores_df, ["feature", "bin"], "left")
        .groupBy(id_col)
        .agg(
            zeroifnull(F.sum("surprise")).cast("double").alias("score"),
            F.max(contribution)["feature"].alias("top_feature"),
        )
    )

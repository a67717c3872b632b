"""The model table: lagged inputs, region context and categories per region-year.

All inputs come from one window per region (ordered by year) plus a broadcast of the
panel's first year, so the table costs one shuffle on region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip

CATEGORICAL = ["region", "region_type", "risk_category"]
NUMERIC = [
    "year",
    "years_from_start",
    "prev_year_accidents",
    "rolling_2yr_avg",
    "rolling_3yr_avg",
    "yoy_pct_change_safe",
    "region_avg_accidents",
    "region_latest_accidents",
    "risk_score",
]
LABEL = "accidents"
FEATURES_USED = CATEGORICAL + NUMERIC
# Inputs of ``point_in_time_features``: the risk score and category use the latest year.
PAST_CATEGORICAL = ["region", "region_type"]
PAST_NUMERIC = [name for name in NUMERIC if name != "risk_score"]

GROWTH_LOW, GROWTH_HIGH = -80.0, 120.0


def _first_year(panel: DataFrame) -> DataFrame:
    return panel.agg(F.min("year").alias("_first_year"))


def make_features(panel: DataFrame, missing_score: float = 0.0) -> DataFrame:
    """One row per panel row except each region's first, with 12 inputs and the label.

    The inputs follow the published model table, label-derived ones included: the
    growth of the row itself and the region's full-history mean and latest value. Use
    :func:`point_in_time_features` for inputs that only look backwards.
    """
    w = Window.partitionBy("region").orderBy("year")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    acc = F.col(LABEL)
    rows = panel.crossJoin(F.broadcast(_first_year(panel))).select(
        "region",
        "region_type",
        F.coalesce(F.col("risk_category"), F.lit("Unknown")).alias("risk_category"),
        F.col("year").cast("int").alias("year"),
        (F.col("year") - F.col("_first_year")).cast("double").alias("years_from_start"),
        F.lag(acc).over(w).cast("double").alias("prev_year_accidents"),
        F.avg(acc).over(w.rowsBetween(-2, -1)).alias("rolling_2yr_avg"),
        F.avg(acc).over(w.rowsBetween(-3, -1)).alias("rolling_3yr_avg"),
        clip(F.coalesce(F.col("yoy_pct_change"), F.lit(0.0)), GROWTH_LOW, GROWTH_HIGH).alias(
            "yoy_pct_change_safe"
        ),
        F.avg(acc).over(whole).alias("region_avg_accidents"),
        F.last(acc).over(whole).cast("double").alias("region_latest_accidents"),
        F.coalesce(F.col("risk_score"), F.lit(missing_score)).cast("double").alias("risk_score"),
        acc.cast("long").alias(LABEL),
    )
    return rows.where(F.col("prev_year_accidents").isNotNull())


def point_in_time_features(panel: DataFrame) -> DataFrame:
    """The model table without look-ahead: every input uses only earlier years.

    Growth is the change from the second-previous to the previous row, the region mean
    covers earlier rows only, and the latest value is the previous one.
    """
    w = Window.partitionBy("region").orderBy("year")
    acc = F.col(LABEL)
    prev = F.lag(acc, 1).over(w)
    prev2 = F.lag(acc, 2).over(w)
    growth = F.when(prev2.isNotNull() & (prev2 != 0), (prev - prev2) * 100.0 / prev2)
    rows = panel.crossJoin(F.broadcast(_first_year(panel))).select(
        "region",
        "region_type",
        F.col("year").cast("int").alias("year"),
        (F.col("year") - F.col("_first_year")).cast("double").alias("years_from_start"),
        prev.cast("double").alias("prev_year_accidents"),
        F.avg(acc).over(w.rowsBetween(-2, -1)).alias("rolling_2yr_avg"),
        F.avg(acc).over(w.rowsBetween(-3, -1)).alias("rolling_3yr_avg"),
        clip(F.coalesce(growth, F.lit(0.0)), GROWTH_LOW, GROWTH_HIGH).alias("yoy_pct_change_safe"),
        F.avg(acc).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("region_avg_accidents"),
        prev.cast("double").alias("region_latest_accidents"),
        acc.cast("long").alias(LABEL),
    )
    return rows.where(F.col("prev_year_accidents").isNotNull())


class EmptySplitError(ValueError):
    """Raised when the train or the test side of a time split has no rows."""


def time_split(features: DataFrame, test_year: int) -> DataFrame:
    """Label rows 'train' (earlier years) or 'test' (the test year); later rows drop.

    One aggregate counts both sides; an empty side raises before any model is fitted.
    """
    split = features.where(F.col("year") <= test_year).withColumn(
        "split", F.when(F.col("year") < test_year, F.lit("train")).otherwise(F.lit("test"))
    )
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    ).first()
    if not counts["train"] or not counts["test"]:
        raise EmptySplitError(
            f"time split at {test_year} is empty: {counts['train']} train, {counts['test']} test rows"
        )
    return split

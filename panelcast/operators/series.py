"""Per-region series over the panel: changes, moving means, context, shares, extremes.

Every per-region operator uses the same window, partitioned by region and ordered by
year, so Catalyst evaluates all of its frames in one Window node after one shuffle on
region. Frames count rows, not calendar years: a region with a missing year compares
its next row with the last row it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import trend_direction
from panelcast.functions.numeric import clip, percent_change, r2


def region_window(region: str = "region", period: str = "year") -> Window:
    return Window.partitionBy(region).orderBy(period)


def mean_of_rows(value: str, window: Window, back: range) -> Column:
    """Mean of the values that many rows ``back``, without missing ones; null if all are.

    Looking up single rows costs less than a moving frame, which is added up anew for each row.
    """
    found = [F.lag(value, k).over(window) if k else F.col(value) for k in reversed(back)]
    total = sum((F.coalesce(x.cast("double"), F.lit(0.0)) for x in found), F.lit(0.0))
    count = sum((x.isNotNull().cast("int") for x in found), F.lit(0))
    return F.when(count > 0, total / count)


def period_change(panel: DataFrame, region: str = "region", value: str = "accidents") -> DataFrame:
    """Previous observed value, change and two-decimal percent change per row.

    Null on a region's first row; the percent is null when the previous value is 0.
    """
    w = region_window(region)
    prev = F.lag(value).over(w)
    return (
        panel.withColumn("prev_year_accidents", prev)
        .withColumn("yoy_change", F.col(value) - F.col("prev_year_accidents"))
        .withColumn("yoy_pct_change", percent_change("yoy_change", "prev_year_accidents"))
    )


def rolling_mean(
    panel: DataFrame,
    sizes: tuple[int, ...] = (2, 3),
    region: str = "region",
    value: str = "accidents",
) -> DataFrame:
    """Two-decimal means of the current row and up to ``k - 1`` rows before it."""
    w = region_window(region)
    return panel.withColumns({f"rolling_{k}yr_avg": r2(mean_of_rows(value, w, range(k))) for k in sizes})


def lagged_rolling_mean(
    panel: DataFrame,
    sizes: tuple[int, ...] = (2, 3),
    region: str = "region",
    value: str = "accidents",
    names: dict[int, str] | None = None,
) -> DataFrame:
    """Unrounded means of up to ``k`` rows before the current one (current excluded).

    Null on a region's first row. These are model inputs, free of the current value.
    """
    w = region_window(region)
    names = names or {k: f"lag_{k}_avg" for k in sizes}
    return panel.withColumns({names[k]: F.avg(value).over(w.rowsBetween(-k, -1)) for k in sizes})


def entity_context(
    panel: DataFrame,
    region: str = "region",
    value: str = "accidents",
    first_year: Column | int | None = None,
) -> DataFrame:
    """Region mean and last value on every row, plus years since the panel's first year.

    The panel's first year is one global minimum: a one-row aggregate joined back by
    broadcast, so no row moves for it.
    """
    whole = Window.partitionBy(region).orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    out = panel.withColumns(
        {
            "region_avg": F.avg(value).over(whole),
            "region_last": F.last(value).over(whole),
        }
    )
    if first_year is None:
        start = panel.agg(F.min("year").alias("_first_year"))
        out = out.crossJoin(F.broadcast(start))
        return out.withColumn("years_from_start", F.col("year") - F.col("_first_year")).drop(
            "_first_year"
        )
    return out.withColumn("years_from_start", F.col("year") - F.lit(first_year))


def year_totals(panel: DataFrame, value: str = "accidents") -> DataFrame:
    """Sum per year: at most one row per period, so it is safe to broadcast back."""
    return panel.groupBy("year").agg(F.sum(value).alias("total_accidents"))


def share_of_total(panel: DataFrame, value: str = "accidents") -> DataFrame:
    """Each row's two-decimal share of its year's total (null when the total is 0)."""
    totals = year_totals(panel, value)
    return panel.join(F.broadcast(totals), "year", "left").withColumn(
        "national_share_pct", percent_change(value, "total_accidents")
    )


def safe_growth(
    df: DataFrame,
    pct: str = "yoy_pct_change",
    low: float = -80.0,
    high: float = 120.0,
    out: str = "yoy_pct_change_safe",
) -> DataFrame:
    """Percent change with undefined values as 0, limited to ``[low, high]``."""
    return df.withColumn(out, clip(F.coalesce(F.col(pct), F.lit(0.0)), low, high))


def entity_extremes(panel: DataFrame, region: str = "region", value: str = "accidents") -> DataFrame:
    """Peak and lowest value per region with their years; ties go to the earliest year.

    ``max`` of (value, -year) and ``min`` of (value, year) pick both in one aggregate.
    """
    peak = F.max(F.struct(F.col(value).alias("v"), (-F.col("year")).alias("y")))
    low = F.min(F.struct(F.col(value).alias("v"), F.col("year").alias("y")))
    return (
        panel.groupBy(region)
        .agg(peak.alias("_peak"), low.alias("_low"))
        .select(
            region,
            (-F.col("_peak.y")).cast("int").alias("peak_year"),
            F.col("_peak.v").alias("peak_accidents"),
            F.col("_low.y").cast("int").alias("lowest_year"),
            F.col("_low.v").alias("lowest_accidents"),
        )
    )

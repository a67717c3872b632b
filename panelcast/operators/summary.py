"""Per-region summary: yearly values, latest change, mean, total, growth rate, extremes,
latest rank and share, risk score, category and trend.

The summary is one grouped aggregate over the panel (conditional aggregates pick each
year), followed by column arithmetic. The risk score needs two global maxima; they are
a one-row aggregate joined back by broadcast, never a window over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import risk_category as risk_band
from panelcast.functions.labels import trend_direction
from panelcast.functions.numeric import percent_change, r2
from panelcast.spec import DEFAULT_WEIGHTS, YEARS, RiskWeights


def _y(year: int) -> str:
    return f"y{year}"


def latest_change(wide: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Latest value and its change against the calendar year before (not the last row).

    ``wide`` has one ``y<year>`` column per year.
    """
    last, prev = _y(years[-1]), _y(years[-2])
    return wide.withColumns(
        {
            "latest_accidents": F.col(last),
            "change_2022_2023": F.col(last) - F.col(prev),
        }
    ).withColumn("pct_change_2022_2023", percent_change("change_2022_2023", prev))


def span_mean_total(wide: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Two-decimal mean and sum of the non-null year columns (missing years skipped)."""
    cols = [F.col(_y(y)) for y in years]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0)).cast("long")
    return wide.withColumns(
        {
            "avg_accidents": r2(F.when(present > 0, total / present)),
            "total_accidents": F.when(present > 0, total),
        }
    )


def cagr(wide: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Two-decimal compound yearly growth between the first and last fixed years.

    Null when either end is missing or the first is 0.
    """
    first, last = F.col(_y(years[0])), F.col(_y(years[-1]))
    span = years[-1] - years[0]
    ratio = F.when(first.isNotNull() & (first != 0) & last.isNotNull(), last / first)
    return wide.withColumn("cagr_pct", r2((F.pow(ratio, 1.0 / span) - 1.0) * 100.0))


def growth_from_zero(prev_col: str, last_col: str):
    """True when a value grows from a zero base, where a percent change is undefined."""
    return (F.col(prev_col) == 0) & (F.col(last_col) > 0)


def risk_score(
    summary: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    latest: str = "latest_accidents",
    growth: str = "pct_change_2022_2023",
    share: str = "latest_share_pct",
    from_zero: str = "_from_zero",
) -> DataFrame:
    """0-100 score from latest volume, recent growth and share, two decimals.

    volume = L / max(L) * 60, share = H / max(H) * 15 (each 0 when its maximum is 0 or
    null), growth = (g + 50) / 100 * 25 with g the growth limited to +-50 (null counts
    0, growth from a zero base counts +50). Null latest value gives a null score.
    ``summary`` must carry a boolean ``from_zero`` column.
    """
    maxima = summary.agg(
        F.max(F.col(latest).cast("double")).alias("_lmax"),
        F.max(F.col(share)).alias("_hmax"),
    )
    lim = weights.growth_limit
    g = (
        F.when(F.coalesce(F.col(from_zero), F.lit(False)), F.lit(lim))
        .otherwise(F.least(F.greatest(F.coalesce(F.col(growth), F.lit(0.0)), F.lit(-lim)), F.lit(lim)))
    )
    volume = F.when(
        F.col("_lmax").isNull() | (F.col("_lmax") == 0), F.lit(0.0)
    ).otherwise(F.col(latest).cast("double") / F.col("_lmax") * weights.volume)
    share_term = F.when(
        F.col("_hmax").isNull() | (F.col("_hmax") == 0), F.lit(0.0)
    ).otherwise(F.coalesce(F.col(share), F.lit(0.0)) / F.col("_hmax") * weights.share)
    growth_term = (g + lim) / (2 * lim) * weights.growth
    score = F.when(F.col(latest).isNotNull(), r2(volume + growth_term + share_term))
    return (
        summary.crossJoin(F.broadcast(maxima))
        .withColumn("risk_score", score)
        .drop("_lmax", "_hmax")
    )


def entity_summary(
    panel: DataFrame,
    years: tuple[int, ...] = YEARS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    keep: Callable[[DataFrame], DataFrame] = lambda grouped: grouped,
) -> DataFrame:
    """One row per region from a panel carrying ranking and national_share_pct.

    One grouped aggregate collects the yearly values, the latest rank and share, the
    mean, the total and both extremes; the rest is column arithmetic. ``keep`` may store
    the grouped rows, which the scores' maxima and the scores themselves both read.
    """
    last = years[-1]
    peak = F.max(F.struct(F.col("accidents").alias("v"), (-F.col("year")).alias("y")))
    low = F.min(F.struct(F.col("accidents").alias("v"), F.col("year").alias("y")))
    aggs = [F.sum(F.when(F.col("year") == y, F.col("accidents"))).alias(_y(y)) for y in years]
    aggs += [
        F.max(F.when(F.col("year") == last, F.col("ranking"))).alias("latest_ranking"),
        F.max(F.when(F.col("year") == last, F.col("national_share_pct"))).alias("latest_share_pct"),
        r2(F.avg("accidents")).alias("avg_accidents"),
        F.sum("accidents").alias("total_accidents"),
        peak.alias("_peak"),
        low.alias("_low"),
    ]
    wide = keep(panel.groupBy("region", "region_type").agg(*aggs))
    wide = cagr(latest_change(wide, years), years)
    wide = wide.withColumn("_from_zero", growth_from_zero(_y(years[-2]), _y(last)))
    scored = risk_score(wide, weights)
    return scored.select(
        "region",
        "region_type",
        *[_y(y) for y in years],
        "change_2022_2023",
        "pct_change_2022_2023",
        "avg_accidents",
        "latest_accidents",
        "cagr_pct",
        "total_accidents",
        "latest_ranking",
        "latest_share_pct",
        (-F.col("_peak.y")).cast("int").alias("peak_year"),
        F.col("_peak.v").alias("peak_accidents"),
        F.col("_low.y").cast("int").alias("lowest_year"),
        F.col("_low.v").alias("lowest_accidents"),
        "risk_score",
        risk_band("risk_score", weights).alias("risk_category"),
        trend_direction("change_2022_2023").alias("trend_direction"),
    )


def attach_risk(panel: DataFrame, summary: DataFrame) -> DataFrame:
    """Copy each region's current score and category onto all its rows.

    The scores of one task's regions are few and small, so looking them up in a hash table
    saves sorting the whole panel.
    """
    risk = summary.select("region", "risk_score", "risk_category").hint("shuffle_hash")
    return panel.join(risk, "region", "left")

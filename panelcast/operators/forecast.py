"""Recursive multi-year forecasts with widening bands, and what-if scenarios.

Each forecast step feeds the previous step's rounded prediction back as history, so no
window can express it. The job keeps one row per region holding its recent values as
a short array, runs one predictor pass per step over all regions at once (no shuffle
after the seed), collects the step results in an array column, and explodes it once
at the end. The number of passes is the number of forecast years, whatever the number
of regions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip
from panelcast.session import cut_lineage

FORECAST_COLUMNS = [
    "region",
    "year",
    "forecast_accidents",
    "lower_estimate",
    "upper_estimate",
    "risk_category",
    "risk_score",
]

GROWTH_LOW, GROWTH_HIGH = -80.0, 120.0


def forecast_seed(
    panel: DataFrame,
    missing_score: float = 50.0,
    recent_size: int = 3,
) -> DataFrame:
    """Starting state of every region: context of its latest row and recent history.

    ``recent`` holds the last values (at most ``recent_size``, oldest first), and
    ``last_growth`` the latest defined growth limited to -80..120, where growth from a
    zero base counts as the upper limit; 0 when no row has a defined growth. A region
    has at most one row per year, so collecting its rows stays small.
    """
    growth = F.when(
        (F.col("prev_year_accidents") == 0) & (F.col("accidents") > 0), F.lit(GROWTH_HIGH)
    ).otherwise(clip("yoy_pct_change", GROWTH_LOW, GROWTH_HIGH))
    latest = F.max_by(
        F.struct("region_type", "risk_category", "risk_score", "year", "accidents"), F.col("year")
    )
    newest_first = F.sort_array(F.collect_list(F.struct("year", "accidents")), asc=False)
    seed = (
        panel.withColumn("_g", growth)
        .groupBy("region")
        .agg(
            latest.alias("_latest"),
            F.avg("accidents").alias("history_mean"),
            F.slice(newest_first, 1, recent_size).alias("_recent"),
            F.max_by(F.col("_g"), F.when(F.col("_g").isNotNull(), F.col("year"))).alias("_lg"),
        )
    )
    return seed.select(
        "region",
        F.col("_latest.region_type").alias("region_type"),
        F.col("_latest.risk_category").alias("risk_category"),
        F.coalesce(F.col("_latest.risk_score"), F.lit(missing_score)).alias("risk_score"),
        "history_mean",
        F.col("_latest.year").cast("int").alias("last_year"),
        F.col("_latest.accidents").alias("last_accidents"),
        F.reverse(F.transform("_recent", lambda s: s["accidents"])).alias("recent"),
        F.coalesce(F.col("_lg"), F.lit(0.0)).alias("last_growth"),
    )


class StepPredictor(Protocol):
    """Adds a ``prediction`` column to a frame of step inputs (see ``step_inputs``).

    Predictors that only compute columns from columns say so by a true ``row_wise``.
    """

    def predict(self, inputs: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class FixedLinearPredictor:
    """``w_prev * prev + w_m2 * mean_of_2 + w_m3 * mean_of_3``: a model-free predictor."""

    w_prev: float = 0.5
    w_m2: float = 0.25
    w_m3: float = 0.25
    row_wise = True

    def predict(self, inputs: DataFrame) -> DataFrame:
        p = (
            F.col("prev_year_accidents") * self.w_prev
            + F.col("rolling_2yr_avg") * self.w_m2
            + F.col("rolling_3yr_avg") * self.w_m3
        )
        return inputs.withColumn("prediction", p)


def _last_values(arr: Column, k: int) -> Column:
    """The last ``k`` elements (all of them when fewer); ``slice(a, -k, k)`` would be
    empty on a shorter array."""
    n = F.least(F.size(arr), F.lit(k))
    return F.slice(arr, F.size(arr) - n + 1, n)


def _mean_last(arr: Column, k: int) -> Column:
    size = F.size(arr)
    found = [F.when(size >= i, F.get(arr, size - i).cast("double")).otherwise(0.0) for i in range(k, 0, -1)]
    return sum(found, F.lit(0.0)) / F.least(size, F.lit(k))


def step_inputs(state: DataFrame, first_year: int) -> DataFrame:
    """Model inputs of one forecast step from the recursive state.

    prev, the means of the last two and three values, the running growth, the fixed
    history mean and last actual value, and years since the panel's first year.
    """
    r = F.col("recent")
    return state.withColumns(
        {
            "prev_year_accidents": F.element_at(r, -1).cast("double"),
            "rolling_2yr_avg": _mean_last(r, 2),
            "rolling_3yr_avg": _mean_last(r, 3),
            "yoy_pct_change_safe": F.col("growth"),
            "region_avg_accidents": F.col("history_mean").cast("double"),
            "region_latest_accidents": F.col("last_accidents").cast("double"),
            "years_from_start": (F.col("year") - F.lit(first_year)).cast("double"),
        }
    )


def band_bounds(pred: Column, h: Column, rmse: float | Column) -> tuple[Column, Column]:
    """Band around a forecast: ``max(rmse * (1 + 0.12 h), 0.06 pred)``.

    lower = max(0, R(pred - band)), upper = max(lower, R(pred + band)), R rounding to
    an integer with ties to even. A heuristic band, not a calibrated interval.
    """
    rm = rmse if isinstance(rmse, Column) else F.lit(float(rmse))
    p = pred.cast("double")
    band = F.greatest(F.coalesce(rm, F.lit(0.0)) * (F.lit(1.0) + F.lit(0.12) * h), F.lit(0.06) * p)
    lower = F.greatest(F.lit(0.0), F.rint(p - band)).cast("long")
    upper = F.greatest(lower.cast("double"), F.rint(p + band)).cast("long")
    return lower, upper


def forecast_bands(panel: DataFrame, rmse: float, horizons: int = 5) -> DataFrame:
    """Bands around stand-in forecasts (each row's own value) for horizons 1..n."""
    rows = panel.select(
        "region", "year", F.col("accidents").alias("pred"),
        F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("h"),
    )
    lower, upper = band_bounds(F.col("pred"), F.col("h"), rmse)
    return rows.select("region", "year", F.col("h").cast("int"), "pred", lower.alias("lower"), upper.alias("upper"))


def recursive_forecast(
    seed: DataFrame,
    predictor: StepPredictor,
    steps: int,
    rmse: float | None,
    first_year: int,
    start_year: int | None = None,
) -> DataFrame:
    """Forecast every seeded region ``steps`` years ahead, feeding predictions back.

    With ``start_year`` the years are start_year .. start_year + steps - 1 for every
    region; without it each region starts after its own last year. The horizon of the
    band is always counted from the region's own last year. Each prediction becomes
    max(0, R(p)); the growth input of the next step is the change from the previous
    value (0 from a zero base), limited to -80..120.
    """
    state = seed.withColumns(
        {
            "growth": F.col("last_growth").cast("double"),
            "recent": F.transform("recent", lambda x: x.cast("long")),
            "_out": F.array().cast("array<struct<year:int,forecast:bigint>>"),
        }
    )
    keep = state.columns
    for k in range(steps):
        if start_year is None:
            year = F.col("last_year") + F.lit(k + 1)
        else:
            year = F.lit(start_year + k)
        inputs = step_inputs(state.withColumn("year", year.cast("int")), first_year)
        predicted = predictor.predict(inputs)
        f = F.greatest(F.lit(0.0), F.rint(F.col("prediction"))).cast("long")
        prev = F.element_at(F.col("recent"), -1)
        change = F.when(prev == 0, F.lit(0.0)).otherwise((f - prev) * 100.0 / prev)
        state = predicted.select(
            *[c for c in keep if c not in ("recent", "growth", "_out")],
            _last_values(F.concat(F.col("recent"), F.array(f)), 3).alias("recent"),
            clip(change, GROWTH_LOW, GROWTH_HIGH).alias("growth"),
            F.concat(
                F.col("_out"), F.array(F.struct(F.col("year").alias("year"), f.alias("forecast")))
            ).alias("_out"),
        )
        # Each step's inputs are built from the previous step's outputs several times
        # over; without a cut the optimizer would inline them into expressions that
        # grow exponentially with the step count. Unpacking an array of one row fixes its
        # values, so all steps run in one pass; other predictors may read the state
        # several times, so it is checkpointed for them.
        if getattr(predictor, "row_wise", False):
            state = state.select(F.inline(F.array(F.struct(*state.columns))))
        else:
            state = cut_lineage(state)
    rows = state.select(
        "region", "last_year", "risk_category", "risk_score", F.inline("_out")
    )
    lower, upper = band_bounds(F.col("forecast"), F.col("year") - F.col("last_year"), rmse if rmse is not None else 0.0)
    return rows.select(
        "region",
        F.col("year").cast("int").alias("year"),
        F.col("forecast").alias("forecast_accidents"),
        lower.alias("lower_estimate"),
        upper.alias("upper_estimate"),
        "risk_category",
        F.col("risk_score").cast("double").alias("risk_score"),
    )


SCENARIO_LIMITS = {"growth_pct": (-10.0, 20.0), "safety_pct": (0.0, 50.0), "buffer_pct": (0.0, 30.0)}


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios whose three parameters are present and inside their allowed ranges."""
    cond = F.lit(True)
    for c, (lo, hi) in SCENARIO_LIMITS.items():
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= lo) & (F.col(c) <= hi)
    return scenarios.where(cond)


def scenario_forecast(forecast: DataFrame, scenarios: DataFrame, base_year: int) -> DataFrame:
    """Apply every valid scenario to every forecast row.

    f = (1 + growth / 100) ** h * (1 - safety / 100), h counted from ``base_year``; the
    forecast is scaled by f and the bounds by f times (1 -+ buffer / 100), each floored
    at 0 and rounded with ties to even. The output is by definition one row per
    scenario and forecast row.
    """
    valid = valid_scenarios(scenarios).select("scenario_id", "growth_pct", "safety_pct", "buffer_pct")
    h = (F.col("year") - F.lit(base_year)).cast("double")
    f = F.pow(1.0 + F.col("growth_pct") / 100.0, h) * (1.0 - F.col("safety_pct") / 100.0)
    b = F.col("buffer_pct") / 100.0

    def scaled(c: Column) -> Column:
        return F.rint(F.greatest(F.lit(0.0), c)).cast("long")

    return forecast.crossJoin(valid).select(
        F.col("scenario_id").cast("long"),
        "region",
        "year",
        "forecast_accidents",
        scaled(F.col("forecast_accidents") * f).alias("scenario_forecast"),
        scaled(F.col("lower_estimate") * f * (1.0 - b)).alias("scenario_lower"),
        scaled(F.col("upper_estimate") * f * (1.0 + b)).alias("scenario_upper"),
    )


MAX_COMPARED = 6


def check_compare_selection(regions: list[str]) -> None:
    if len(regions) > MAX_COMPARED:
        raise ValueError(f"at most {MAX_COMPARED} regions can be compared, got {len(regions)}")


def stack_series(actual: DataFrame, forecast: DataFrame, scenario: DataFrame | None) -> DataFrame:
    """Actual values, base forecast and scenario forecast under one value column."""
    parts = actual.select(F.lit("Actual").alias("type"), "year", F.col("accidents").alias("value"))
    parts = parts.unionByName(
        forecast.select(F.lit("Forecast").alias("type"), "year", F.col("forecast_accidents").alias("value"))
    )
    if scenario is not None:
        parts = parts.unionByName(
            scenario.select(F.lit("Scenario").alias("type"), "year", F.col("scenario_forecast").alias("value"))
        )
    return parts.select("type", F.col("year").cast("int"), F.col("value").cast("long"))

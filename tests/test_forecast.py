"""Forecast bands, scenarios and the recursion, checked against plain Python."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc


def _bands(spark, pred, h, rmse):
    df = spark.createDataFrame([(pred, h)], "p long, h int")
    lo, up = fc.band_bounds(F.col("p"), F.col("h"), rmse)
    r = df.select(lo.alias("lo"), up.alias("up")).first()
    return r["lo"], r["up"]


@pytest.mark.parametrize(
    "pred, h, expected",
    [(20290, 1, (18235, 22345)), (35074, 1, (32970, 37178)), (143, 1, (0, 2198)), (5972, 2, (3697, 8247))],
)
def test_band_known_values(spark, pred, h, expected):
    assert _bands(spark, pred, h, 1834.92) == expected


def test_scenario_known_value_and_identity(spark):
    fcst = spark.createDataFrame(
        [("R", 2024, 35074, 32970, 37178, "High", 60.0)],
        "region string, year int, forecast_accidents long, lower_estimate long, upper_estimate long, "
        "risk_category string, risk_score double",
    )
    scen = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.0), (2, 3.0, 12.0, 5.0), (3, 25.0, 10.0, 5.0), (4, 3.0, None, 5.0)],
        "scenario_id long, growth_pct double, safety_pct double, buffer_pct double",
    )
    out = {r["scenario_id"]: r for r in fc.scenario_forecast(fcst, scen, 2023).collect()}
    assert set(out) == {1, 2}
    assert (out[2]["scenario_forecast"], out[2]["scenario_lower"], out[2]["scenario_upper"]) == (31791, 28390, 35383)
    assert (out[1]["scenario_forecast"], out[1]["scenario_lower"], out[1]["scenario_upper"]) == (35074, 32970, 37178)


def _python_forecast(history, steps):
    v = list(history)
    out = []
    for _ in range(steps):
        prev = v[-1]
        m2 = sum(v[-2:]) / len(v[-2:])
        m3 = sum(v[-3:]) / len(v[-3:])
        p = 0.5 * prev + 0.25 * m2 + 0.25 * m3
        f = max(0, round(p))
        v.append(f)
        out.append(f)
    return out


def test_recursion_matches_python(spark):
    # Invented regions with one, two and many years of history.
    panel = spark.createDataFrame(
        [
            ("A", "State", 2019, 100, None, None, "Low", 10.0),
            ("A", "State", 2020, 130, 100, 30.0, "Low", 10.0),
            ("A", "State", 2021, 125, 130, -3.85, "Low", 10.0),
            ("A", "State", 2023, 141, 125, 12.8, "Low", 10.0),
            ("B", "State", 2022, 7, None, None, "Unknown", None),
            ("C", "State", 2021, 0, None, None, "Low", 1.0),
            ("C", "State", 2022, 3, 0, None, "Low", 1.0),
        ],
        "region string, region_type string, year int, accidents long, prev_year_accidents long, "
        "yoy_pct_change double, risk_category string, risk_score double",
    )
    seed = fc.forecast_seed(panel)
    seeds = {r["region"]: r for r in seed.collect()}
    assert seeds["A"]["recent"] == [130, 125, 141]
    assert seeds["B"]["risk_score"] == 50.0
    assert seeds["C"]["last_growth"] == 120.0
    assert seeds["A"]["last_growth"] == 12.8
    out = fc.recursive_forecast(seed, fc.FixedLinearPredictor(), 5, 1834.92, 2019, start_year=2024)
    got = {}
    for r in out.collect():
        got.setdefault(r["region"], []).append((r["year"], r["forecast_accidents"]))
        assert 0 <= r["lower_estimate"] <= r["forecast_accidents"] <= r["upper_estimate"]
    hist = {"A": [100, 130, 125, 141], "B": [7], "C": [0, 3]}
    for region, h in hist.items():
        assert [f for _, f in sorted(got[region])] == _python_forecast(h, 5)
        assert [y for y, _ in sorted(got[region])] == [2024, 2025, 2026, 2027, 2028]


def test_compare_rejects_more_than_six():
    with pytest.raises(ValueError):
        fc.check_compare_selection(list("abcdefg"))


def test_predictors_of_columns_run_all_steps_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(fc, "cut_lineage", None)  # a stored step would fail
    rows = [("A", "State", "Low", 10.0, 100.0, 2023, 40, [10, 20, 40], 0.0), ("B", "State", "Low", 10.0, 7.0, 2023, 7, [7], 0.0)]
    names = "region string, region_type string, risk_category string, risk_score double, history_mean double, "
    seed = spark.createDataFrame(rows, names + "last_year int, last_accidents long, recent array<long>, last_growth double")
    out = fc.recursive_forecast(seed, fc.FixedLinearPredictor(), 3, 0.0, 2019, start_year=2024).collect()
    found = {(r["region"], r["year"]): r["forecast_accidents"] for r in out}
    for region, history in {"A": [10, 20, 40], "B": [7]}.items():
        assert [found[region, y] for y in (2024, 2025, 2026)] == _python_forecast(history, 3)

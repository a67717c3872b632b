"""Model table inputs against a plain Python computation on a small panel."""

import pytest

from panelcast.models.features import make_features, point_in_time_features, time_split
from panelcast.operators import series

# Invented panel rows, made up for the test: a gap, a zero and a single-year region.
ROWS = [
    ("A", "State", 2019, 10, None, "Low", 20.0),
    ("A", "State", 2020, 0, -100.0, "Low", 20.0),
    ("A", "State", 2022, 5, None, "Low", 20.0),
    ("A", "State", 2023, 8, 60.0, "Low", 20.0),
    ("B", "Union Territory", 2021, 7, None, None, None),
    ("B", "Union Territory", 2023, 14, 100.0, None, None),
    ("C", "State", 2023, 3, None, "Low", 1.0),
]
SCHEMA = (
    "region string, region_type string, year int, accidents long, yoy_pct_change double, "
    "risk_category string, risk_score double"
)


def _expected():
    out = {}
    by_region = {}
    for r in ROWS:
        by_region.setdefault(r[0], []).append(r)
    for region, rows in by_region.items():
        rows.sort(key=lambda r: r[2])
        vals = [r[3] for r in rows]
        for i, r in enumerate(rows):
            if i == 0:
                continue
            before = vals[:i]
            growth = r[4] if r[4] is not None else 0.0
            out[(region, r[2])] = {
                "prev_year_accidents": float(vals[i - 1]),
                "rolling_2yr_avg": sum(before[-2:]) / len(before[-2:]),
                "rolling_3yr_avg": sum(before[-3:]) / len(before[-3:]),
                "yoy_pct_change_safe": min(max(growth, -80.0), 120.0),
                "region_avg_accidents": sum(vals) / len(vals),
                "region_latest_accidents": float(vals[-1]),
                "years_from_start": float(r[2] - 2019),
                "risk_score": r[6] if r[6] is not None else 0.0,
                "risk_category": r[5] if r[5] is not None else "Unknown",
            }
    return out


def test_make_features(spark):
    got = {(r["region"], r["year"]): r for r in make_features(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    want = _expected()
    assert set(got) == set(want)
    for key, exp in want.items():
        for col, v in exp.items():
            assert got[key][col] == pytest.approx(v) if isinstance(v, float) else got[key][col] == v


def test_point_in_time_features_look_back_only(spark):
    got = {
        (r["region"], r["year"]): r
        for r in point_in_time_features(spark.createDataFrame(ROWS, SCHEMA)).collect()
    }
    a22 = got[("A", 2022)]
    assert a22["region_latest_accidents"] == 0.0
    assert a22["region_avg_accidents"] == pytest.approx(5.0)
    # growth from 10 to 0 is -100, limited to -80
    assert a22["yoy_pct_change_safe"] == -80.0
    a23 = got[("A", 2023)]
    # growth from a zero base is undefined and becomes 0
    assert a23["yoy_pct_change_safe"] == 0.0


def test_time_split_fails_on_empty_side(spark):
    from panelcast.models.features import EmptySplitError

    feats = make_features(spark.createDataFrame(ROWS, SCHEMA))
    with pytest.raises(EmptySplitError):
        time_split(feats, 2019)


def test_moving_means_leave_out_missing_values(spark):
    rows = spark.createDataFrame([("a", y, v) for y, v in enumerate([None, 4, None, 7, 9])], "region string, year int, accidents long")
    found = series.rolling_mean(rows).orderBy("year").collect()
    assert [r.rolling_2yr_avg for r in found] == [None, 4.0, 4.0, 7.0, 8.0]
    assert [r.rolling_3yr_avg for r in found] == [None, 4.0, 4.0, 5.5, 8.0]
    found = rows.withColumn("mean", series.mean_of_rows("accidents", series.region_window(), range(1, 3)))
    assert [r["mean"] for r in found.orderBy("year").collect()] == [None, None, 4.0, 4.0, 7.0]

"""Report tables on a small summary and panel built by the test."""

from panelcast.operators import reports

# Invented regions, made up for the test.
SUMMARY = [
    ("Alpha", 110000, 10000, 10.0, 48.5, 90.0, "Very High", "Increasing", 100000, 110000),
    ("Beta", 72000, -8000, -10.0, 31.74, 59.09, "High", "Decreasing", 80000, 72000),
    ("Golf", 44000, 0, 0.0, 19.4, 42.5, "Moderate", "Stable", 44000, 44000),
    ("Fox", 9, 9, None, 0.0, 25.0, "Low", "Increasing", 0, 9),
    ("Echo", None, None, None, None, None, "Unknown", "Stable", 0, None),
    ("Zeta", 9, 1, 1234.567, 0.0, 25.0, "Low", "Increasing", 8, 9),
]
SUMMARY_SCHEMA = (
    "region string, latest_accidents long, change_2022_2023 long, pct_change_2022_2023 double, "
    "latest_share_pct double, risk_score double, risk_category string, trend_direction string, "
    "y2022 long, y2023 long"
)
PANEL = [
    ("Alpha", 2022, 100000, "Very High"),
    ("Alpha", 2023, 110000, "Very High"),
    ("Beta", 2022, 80000, "High"),
    ("Beta", 2023, 72000, "High"),
    ("Golf", 2023, 44000, "Moderate"),
    ("Echo", 2022, 0, "Unknown"),
]
PANEL_SCHEMA = "region string, year int, accidents long, risk_category string"


def test_format_measures(spark):
    df = spark.createDataFrame(SUMMARY, SUMMARY_SCHEMA)
    got = {r["region"]: r for r in reports.format_measures(df).collect()}
    assert got["Alpha"]["latest_text"] == "110,000"
    assert got["Beta"]["growth_text"] == "-10.00%"
    assert got["Echo"]["latest_text"] == "-" and got["Echo"]["growth_text"] == "-"
    assert got["Golf"]["growth_text"] == "0.00%"
    assert got["Zeta"]["growth_text"] == "1234.57%"
    assert got["Alpha"]["file_name"] == "alpha"


def test_recommendation_rules(spark):
    df = spark.createDataFrame(SUMMARY, SUMMARY_SCHEMA)
    got = {r["region"]: r["rule"] for r in reports.recommendation(df).collect()}
    assert got == {"Alpha": 1, "Beta": 2, "Golf": 4, "Fox": 3, "Echo": 4, "Zeta": 3}


def test_headline_kpis(spark):
    panel = spark.createDataFrame(PANEL, PANEL_SCHEMA)
    summary = spark.createDataFrame(SUMMARY, SUMMARY_SCHEMA)
    r = reports.headline_kpis(panel, summary, 2023, ["Very High", "High"]).first()
    assert r["year_total"] == 226000
    assert r["yoy_change"] == 226000 - 180000
    assert abs(r["yoy_pct_change"] - 46000 / 180000 * 100) < 1e-9
    assert (r["top_region"], r["top_accidents"]) == ("Alpha", 110000)
    assert r["high_priority_regions"] == 2
    assert r["avg_per_region"] == 91000.0
    empty = reports.headline_kpis(panel, summary, 2023, ["Low"]).first()
    assert empty["top_region"] is None and empty["avg_per_region"] is None
    first = reports.headline_kpis(panel, summary, 2021, ["High"]).first()
    assert (first["year_total"], first["yoy_change"], first["yoy_pct_change"]) == (0, 0, 0.0)


def test_distinct_values_positions(spark):
    panel = spark.createDataFrame(PANEL, PANEL_SCHEMA)
    rows = reports.distinct_values(panel).collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r["kind"], []).append((r["position"], r["value"]))
    assert sorted(by_kind["region"]) == [(1, "Alpha"), (2, "Beta"), (3, "Echo"), (4, "Golf")]
    assert sorted(by_kind["year"]) == [(1, "2022"), (2, "2023")]
    assert sorted(by_kind["category"]) == [(1, "Very High"), (2, "High"), (3, "Moderate"), (4, "Unknown")]


def test_priority_table_order(spark):
    df = spark.createDataFrame(SUMMARY, SUMMARY_SCHEMA)
    got = [r["region"] for r in reports.priority_table(df).orderBy("priority_rank").collect()]
    assert got == ["Alpha", "Beta", "Golf", "Fox", "Zeta", "Echo"]

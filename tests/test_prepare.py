"""The cleaning job on a six-region sheet with every kind of dirty cell."""

import pytest

from panelcast.plans.prepare import build_panel

from helpers import lookups, make_sheet

# Invented regions and counts, made up for the test.
LINES = [
    ("Alpha", ["1,00,000", "80000", "90000", "100,000", "110000"]),
    ("B & G #", ["50000", "50000", "60000", "80000", "72000"]),
    ("Delta*", ["NA", "-", "800", "800", "801"]),
    ("Echo", ["40", "", "None", "0", "#N/A"]),
    ("Foxtrot", ["5", "5", "9", "0", "9"]),
    ("Golf", ["44000", "44000", "44000", "44000", "44000"]),
    (" All Regions ", ["194045", "174005", "194809", "224800", "226810"]),
    (None, []),
    ("Alpha *", ["1", "1", "1", "1", "1"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    sheet = make_sheet(spark, LINES)
    aliases, members = lookups(spark, aliases=[("B & G", "Beta and Gamma")], members=["Golf"])
    t = build_panel(sheet, aliases, members)
    return t.panel.collect(), {r["region"]: r for r in t.summary.collect()}, t.totals.orderBy("year").collect()


def test_panel_rows(tables):
    panel, _, _ = tables
    assert len(panel) == 25
    assert {(r["region"], r["year"]) for r in panel} == {
        (r["region"], r["year"]) for r in panel
    }


def test_totals(tables):
    _, _, totals = tables
    got = [
        (r["year"], r["total_accidents"], r["median_region_accidents"], r["reporting_regions"], r["total_yoy_pct_change"])
        for r in totals
    ]
    assert got == [
        (2019, 194045, 44000.0, 5, None),
        (2020, 174005, 47000.0, 4, -10.33),
        (2021, 194809, 44000.0, 5, 11.96),
        (2022, 224800, 22400.0, 6, 15.4),
        (2023, 226810, 44000.0, 5, 0.89),
    ]


EXPECTED = {
    "Alpha": (10.0, 48.5, 2.41, 2023, 2020, 90.0, "Very High", "Increasing"),
    "Beta and Gamma": (-10.0, 31.74, 9.54, 2022, 2019, 59.09, "High", "Decreasing"),
    "Golf": (0.0, 19.4, 0.0, 2019, 2019, 42.5, "Moderate", "Stable"),
    "Foxtrot": (None, 0.0, 15.83, 2021, 2022, 25.0, "Low", "Increasing"),
    "Delta": (0.12, 0.35, None, 2023, 2021, 13.08, "Low", "Increasing"),
    "Echo": (None, None, None, 2019, 2022, None, "Unknown", "Stable"),
}


@pytest.mark.parametrize("region", sorted(EXPECTED))
def test_summary(tables, region):
    _, summary, _ = tables
    r = summary[region]
    got = (
        r["pct_change_2022_2023"],
        r["latest_share_pct"],
        r["cagr_pct"],
        r["peak_year"],
        r["lowest_year"],
        r["risk_score"],
        r["risk_category"],
        r["trend_direction"],
    )
    assert got == EXPECTED[region]


def test_region_type_and_repeats(tables):
    _, summary, _ = tables
    assert summary["Golf"]["region_type"] == "Union Territory"
    assert summary["Alpha"]["region_type"] == "State"
    # The repeated Alpha line comes later and does not count.
    assert summary["Alpha"]["y2019"] == 100000
    assert len(summary) == 6


def test_gap_compares_last_observed_row(tables):
    panel, _, _ = tables
    echo = sorted((r["year"], r["prev_year_accidents"], r["yoy_pct_change"]) for r in panel if r["region"] == "Echo")
    assert echo == [(2019, None, None), (2022, 40, -100.0)]


def test_missing_name_column_fails(spark):
    from panelcast.operators.clean import MissingColumnError

    sheet = make_sheet(spark, LINES).drop("region_name")
    aliases, members = lookups(spark)
    with pytest.raises(MissingColumnError):
        build_panel(sheet, aliases, members)

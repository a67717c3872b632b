import pytest
from pyspark.sql import functions as F

from panelcast.functions.labels import risk_category, trend_direction
from panelcast.functions.numeric import r2, round_even_long
from panelcast.functions.text import clean_region_name, parse_number, strip_ws


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("4,56,959", 456959.0),
        ("456,959", 456959.0),
        ("456959", 456959.0),
        ("4,40,00", 44000.0),
        (" 44,000 ", 44000.0),
        ("812.5", 812.5),
        ("12.0", 12.0),
        ("0", 0.0),
        ("-", None),
        ("NA", None),
        ("Na", None),
        ("nan", None),
        ("None", None),
        ("#N/A", None),
        ("n.r.", None),
        ("", None),
        (" ", None),
        (None, None),
        ("NaN", None),
        ("Infinity", None),
        ("12d", None),
        ("1e3", None),
        (" 123\t", 123.0),
        ("4 40", None),
    ],
)
def test_parse_number(spark, cell, expected):
    got = spark.createDataFrame([(cell,)], "c string").select(parse_number("c")).first()[0]
    assert got == expected


def test_clean_region_name_marks_and_white_space(spark):
    names = ["Quenby Reach*", "Ilse Crossing #", "\tVelmora", "Tarnwick ", "A ** B", "Köln *"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_region_name("n")).collect()]
    assert got == ["Quenby Reach", "Ilse Crossing", "Velmora", "Tarnwick", "A  B", "Köln"]
    twice = df.select(clean_region_name(clean_region_name("n"))).collect()
    assert [r[0] for r in twice] == got


def test_strip_ws_keeps_inner_spaces(spark):
    df = spark.createDataFrame([(" a  b 　",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == "a  b"


def test_r2_rounds_half_to_even(spark):
    vals = [0.125, 0.135, 18.445, -0.001, 2.675, 1.005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [round(v * 100) / 100 + 0.0 for v in vals]
    assert str(got[3]) == "0.0"


def test_round_even_long(spark):
    df = spark.createDataFrame([(812.5,), (813.5,), (0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_even_long("x")).collect()] == [812, 814, 0, None]


def test_labels(spark):
    df = spark.createDataFrame([(74.995,), (75.0,), (55.0,), (35.0,), (34.99,), (None,)], "s double")
    cats = [r[0] for r in df.select(risk_category(r2("s"))).collect()]
    assert cats == ["Very High", "Very High", "High", "Moderate", "Low", "Unknown"]
    ch = spark.createDataFrame([(3,), (-1,), (0,), (None,)], "c long")
    assert [r[0] for r in ch.select(trend_direction("c")).collect()] == [
        "Increasing",
        "Decreasing",
        "Stable",
        "Stable",
    ]

"""Reports on deliveries. The sheets and their deliberate faults are made up for the tests."""

from helpers import lookups, make_sheet
from pyspark.sql import functions as F

from panelcast.operators.audit import lookup_gaps, sheet_audit
from panelcast.plans.prepare import clean_lines


def audited(spark, lines, change=None, rank=None, aliases=()):
    sheet = make_sheet(spark, lines)
    if change is not None:
        sheet = sheet.withColumn("change_2022_2023", F.lit(change))
    if rank is not None:
        sheet = sheet.withColumn("ranking_2020", F.lit(rank))
    found = sheet_audit(clean_lines(sheet, lookups(spark, aliases)[0])).collect()
    return sorted((r["row_id"], r["rule"], r["column_name"], r["cell"], r["expected"]) for r in found)


def test_a_clean_sheet_has_no_findings(spark):
    missing = [("A", ["1", " #N/A ", "None", "-", " "]), ("B", [None, "4,40,000", "12.5", "0", "7"]), ("All Regions", ["x"])]
    assert audited(spark, missing) == []


def test_unreadable_counts_and_ranks(spark):
    assert audited(spark, [("A", ["n.r.", "1", "12d", "NaN", "2"])], rank="first") == [
        (1, "unreadable", "accidents_2019", "n.r.", None),
        (1, "unreadable", "accidents_2021", "12d", None),
        (1, "unreadable", "ranking_2020", "first", None),
    ]


def test_negative_counts_are_rounded_first(spark):
    assert audited(spark, [("A", ["-3", "-0.4"])]) == [(1, "negative", "accidents_2019", "-3", None)]


def test_published_change_is_compared_with_known_counts(spark):
    lines = [("A", ["1", "1", "1", "1,000", "1,250"]), ("B", ["1", "1", "1", "10", "15"]), ("C", ["1", "1", "1", None, "15"])]
    assert audited(spark, lines, change="250") == [(2, "change_wrong", "change_2022_2023", "250", 5)]
    assert [f[1] for f in audited(spark, lines, change="n.r.")] == []


def test_repeated_lines_are_compared_with_the_first_one_and_may_break_two_rules(spark):
    lines = [("Old Name", ["5", None, "7", None]), ("New Name*", ["5.0", "6", "n.r.", "NA"]), ("New Name", ["-5", None, "7"])]
    assert audited(spark, lines, aliases=[("Old Name", "New Name")]) == [
        (2, "repeat_differs", "accidents_2020", "6", None),
        (2, "repeat_differs", "accidents_2021", "n.r.", 7),
        (2, "unreadable", "accidents_2021", "n.r.", None),
        (3, "negative", "accidents_2019", "-5", None),
        (3, "repeat_differs", "accidents_2019", "-5", 5),
    ]


def test_lookup_gaps_name_every_region_that_is_alike(spark):
    names = ["Liva Bay", "Liva  Bay", "Ost & Pell", "Québec", "Exact", "Exact"]
    regions = spark.createDataFrame([(n,) for n in names], "region string")
    table = lambda *entries: spark.createDataFrame([(e,) for e in entries], "name string")
    members = table("LIVA BAY", "Exact", "ost and\tpell ", "Ost&Pell", None)
    found = lookup_gaps(regions, {"members": members, "places": table("Quebec", "QUÉBEC", "exact", "exact")}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("members", "LIVA BAY", "Liva Bay"),
        ("members", "LIVA BAY", "Liva  Bay"),
        ("members", "ost and\tpell ", "Ost & Pell"),
        ("members", "Ost&Pell", "Ost & Pell"),
        ("places", "QUÉBEC", "Québec"),
        ("places", "Quebec", None),
        ("places", "exact", "Exact"),
    ], key=str)

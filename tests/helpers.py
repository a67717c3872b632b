"""Builders of small sheets for tests."""

from panelcast.sources.tables import SHEET_SCHEMA

YEARS = (2019, 2020, 2021, 2022, 2023)


def sheet_rows(lines):
    """Sheet rows from (name, counts) pairs; ids in order, ranks and notes empty."""
    rows = []
    for i, (name, counts) in enumerate(lines, start=1):
        counts = list(counts) + [None] * (5 - len(counts))
        rows.append((i, str(i), "Test Sheet", name, *counts, None, None, None, None, None, None, None))
    return rows


def make_sheet(spark, lines):
    return spark.createDataFrame(sheet_rows(lines), SHEET_SCHEMA)


def lookups(spark, aliases=(), members=()):
    a = spark.createDataFrame(list(aliases), "raw_name string, name string")
    m = spark.createDataFrame([(x,) for x in members], "name string")
    return a, m

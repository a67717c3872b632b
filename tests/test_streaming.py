"""Streaming ingestion: any batching and a restart give the batch panel."""

import os

from helpers import lookups, sheet_rows
from pyspark.sql import functions as F

from panelcast.plans.prepare import build_panel
from panelcast.sources.tables import SHEET_SCHEMA, read_lookups, read_sheet
from panelcast.streaming import ingest

COLS = ingest.STREAM_PANEL_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_matches_batch_and_survives_restart(spark, small_dir, tmp_path):
    sheet = read_sheet(spark, small_dir)
    lk = read_lookups(spark, small_dir)
    expected = _rows(build_panel(sheet, lk.aliases, lk.members).panel)

    # Split the sheet into three files by line id, written in reverse id order so
    # repeated lines may arrive before the first listing of their region.
    src = tmp_path / "incoming"
    parts = [sheet.where(F.col("row_id") % 3 == k) for k in (2, 1, 0)]
    store = str(tmp_path / "store")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
        os.rename(next((src / f"part{i}").glob("*.parquet")), src / f"accident_sheet-{i}.parquet")
    glob = str(src / "accident_sheet*.parquet")
    first = ingest.sheet_ingest_stream(spark, glob, store, lk.aliases, lk.members, max_files_per_trigger=1)
    assert len(_rows(first)) < len(expected) or len(expected) == 0

    parts[2].coalesce(1).write.parquet(str(src / "part2"))
    os.rename(next((src / "part2").glob("*.parquet")), src / "accident_sheet-2.parquet")
    final = ingest.sheet_ingest_stream(spark, glob, store, lk.aliases, lk.members, max_files_per_trigger=1)
    assert _rows(final) == expected

    again = ingest.sheet_ingest_stream(spark, glob, store, lk.aliases, lk.members)
    assert _rows(again) == expected


def test_totals_stream(spark, small_dir, tmp_path):
    sheet = read_sheet(spark, small_dir)
    lk = read_lookups(spark, small_dir)
    totals = build_panel(sheet, lk.aliases, lk.members).totals
    expected = sorted((r["year"], r["total_accidents"], r["reporting_regions"]) for r in totals.collect())
    got = ingest.period_totals_stream(
        spark, ingest.sheet_files(small_dir), str(tmp_path / "store"), lk.aliases
    ).collect()
    assert sorted((r["year"], r["total_accidents"], r["reporting_regions"]) for r in got) == expected
    for r in got:
        assert abs(r["avg_region_accidents"] - r["total_accidents"] / r["reporting_regions"]) < 1e-9


def test_totals_change_by_the_difference_of_each_file(spark, tmp_path):
    """Files of made-up lines: an earlier line replaces a later one, repeats add nothing."""
    source, store = tmp_path / "incoming", str(tmp_path / "store")
    aliases, _ = lookups(spark)

    def arrive(name, lines):
        rows = [(line_id, *row[1:]) for (line_id, *_), row in zip(lines, sheet_rows([line[1:] for line in lines]))]
        spark.createDataFrame(rows, SHEET_SCHEMA).coalesce(1).write.parquet(str(source / name))
        os.rename(next((source / name).glob("*.parquet")), source / f"accident_sheet-{name}.parquet")
        found = ingest.period_totals_stream(spark, str(source / "accident_sheet*.parquet"), store, aliases)
        return {r["year"]: (r["total_accidents"], r["reporting_regions"]) for r in found.collect()}

    def stored():
        return [spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "store" / "year-changes").glob("batch_id=*"))]

    first = [(5, "Northland", ["1,000", "10"]), (6, "Southland", ["200", None]), (9, "Northland", ["7", "7"])]
    assert arrive("a", first) == {2019: (1200, 2), 2020: (10, 1)}
    assert arrive("b", first) == {2019: (1200, 2), 2020: (10, 1)}
    # Line 2 is now Northland's first; it has no count for 2020, which so loses its only region.
    assert arrive("c", [(2, "Northland", ["30", None, "4"])]) == {2019: (230, 2), 2021: (4, 1)}
    assert stored() == [2, 0, 3]
    # The same state and files again: without its last commit, the query repeats the last batch.
    commits = tmp_path / "store" / "_totals_checkpoint" / "commits"
    for name in ("2", ".2.crc"):
        (commits / name).unlink(missing_ok=True)
    found = ingest.period_totals_stream(spark, str(source / "accident_sheet*.parquet"), store, aliases)
    assert {r["year"]: r["total_accidents"] for r in found.collect()} == {2019: 230, 2021: 4}


def test_each_file_stores_only_the_first_lines_it_changes(spark, tmp_path):
    """Made-up lines: Southland's earlier line arrives second and replaces the stored one."""
    aliases, _ = lookups(spark)
    source, store = str(tmp_path / "accident_sheet*.parquet"), str(tmp_path / "store")
    found = []
    rows = spark.createDataFrame(sheet_rows([("Southland", ["5"]), ("Northland", ["1"]), ("Southland", ["70"])]), SHEET_SCHEMA)
    for name, kept in (("a", "row_id > 1"), ("b", "row_id < 3")):
        rows.where(kept).write.parquet(str(tmp_path / f"accident_sheet-{name}.parquet"))
        found.append(ingest.period_totals_stream(spark, source, store, aliases).first()["total_accidents"])
    assert found == [71, 6]
    stored = spark.read.parquet(f"{store}/first-lines").select("batch_id", "region", "row_id", "before.row_id").collect()
    assert sorted(map(tuple, stored)) == [(0, "Northland", 2, None), (0, "Southland", 3, None), (1, "Southland", 1, 3)]

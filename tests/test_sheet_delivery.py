"""The sheet's own columns, its CSV form, stored tables and recomputed ranks."""

import pytest
from pyspark.sql import functions as F

from helpers import make_sheet
from panelcast.operators import ranks
from panelcast.functions.numeric import round_ratio
from panelcast.operators.clean import MissingColumnError
from panelcast.plans import jobs
from panelcast.sources import store as st
from panelcast.sources.tables import SHEET_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with one small sheet and empty lookups."""
    path = str(tmp_path / "tables")
    make_sheet(spark, [("Alder", ["5", "6"]), ("Birch", ["7", "1,000"])]).write.parquet(f"{path}/accident_sheet.parquet")
    spark.createDataFrame([], "raw_name string, name string").write.parquet(f"{path}/region_aliases.parquet")
    spark.createDataFrame([], "name string").write.parquet(f"{path}/territory_members.parquet")
    return path


def change_sheet(spark, folder, tmp_path, change):
    new = str(tmp_path / "changed")
    change(spark.read.parquet(f"{folder}/accident_sheet.parquet")).write.parquet(f"{new}/accident_sheet.parquet")
    for name in ("region_aliases", "territory_members"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{new}/{name}.parquet")
    return new


def test_sheet_keeps_its_own_columns(spark, folder, tmp_path):
    new = change_sheet(spark, folder, tmp_path, lambda s: s.drop("ranking_2019").withColumn("region_type", F.lit("Zone")))
    rows = jobs.conform_columns(spark, new)
    assert "ranking_2019" not in rows.columns and {r.region_type for r in rows.collect()} == {"Zone"}
    profile = [r.column_name for r in jobs.profile_table(spark, new).orderBy("position").collect()]
    assert profile == [c for c in SHEET_SCHEMA.names if c != "ranking_2019"] + ["region_type"]
    assert jobs.prepare_panel(spark, new).count() == 4


def test_sheet_without_names_fails(spark, folder, tmp_path):
    new = change_sheet(spark, folder, tmp_path, lambda s: s.drop("region_name"))
    for job in (jobs.conform_columns, jobs.prepare_panel):
        with pytest.raises(MissingColumnError):
            job(spark, new)


def test_damaged_store_is_rebuilt(spark, folder, tmp_path):
    store = tmp_path / "store"
    jobs.materialize_if_missing(spark, folder, str(store))
    version = st.current_version(spark, str(store))
    for part in (store / version / "panel").glob("part-*"):
        part.write_bytes(b"damaged")
        (part.parent / f".{part.name}.crc").unlink()
    assert jobs.materialize_if_missing(spark, folder, str(store)).count() == 4
    assert st.current_version(spark, str(store)) != version


def test_ratio_is_rounded_once(spark):
    rows = spark.createDataFrame([(123449996, 10000000), (12345, 1000), (1, 0)], "a long, b long")
    found = [r[0] for r in rows.select(round_ratio(F.col("a"), F.col("b")).cast("string")).collect()]
    assert found == ["12.34", "12.35", None]


def test_rank_check(spark):
    # Ranks of 2019: 9 -> 1, 7 -> 2 twice, 5 -> 4; the last line has a rank but no count.
    lines = [("A", "9", "1"), ("B", "7", "2"), ("C", "7", "3"), ("D", "5", "4"), ("E", None, "5"), ("F", "1", None), ("A", "99", "8")]
    rows = [(i, "North", r, c, k) for i, (r, c, k) in enumerate(lines)] + [(50, "South", "A", "3", "1")]
    sheet = spark.createDataFrame(rows, "row_id long, jurisdiction string, region string, accidents_2019 string, ranking_2019 string")
    found = ranks.rank_check(sheet).collect()
    assert sorted((r.row_id, r.published_ranking, r.computed_ranking) for r in found) == [(2, 3.0, 2), (4, 5.0, None)]

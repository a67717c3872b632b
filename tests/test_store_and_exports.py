"""Stored tables, exports and the fact table."""

from panelcast.plans import jobs
from panelcast.sources import store as st


def test_materialize_rebuilds_then_reuses(spark, small_dir, tmp_path):
    store = str(tmp_path / "panel-store")
    first = jobs.materialize_if_missing(spark, small_dir, store=store)
    version = st.current_version(spark, store)
    assert version is not None
    second = jobs.materialize_if_missing(spark, small_dir, store=store)
    assert st.current_version(spark, store) == version
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_csv_export_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "export")
    rows = jobs.filter_panel(spark, small_dir)
    jobs.csv_export(spark, small_dir, out=out)
    back = jobs.csv_export(spark, small_dir, out=out).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows.collect()))


def test_profile_counts_every_column(spark, small_dir):
    prof = jobs.profile_table(spark, small_dir).orderBy("position").collect()
    assert prof[0]["column_name"] == "row_id" and prof[0]["data_type"] == "bigint"
    assert all(p["non_null"] <= p["rows"] for p in prof)
    assert prof[0]["non_null"] == prof[0]["rows"]


def test_export_cleans_the_sheet_once(spark, small_dir, tmp_path, monkeypatch):
    calls = []
    tables = jobs._tables
    monkeypatch.setattr(jobs, "_tables", lambda *args: calls.append(args) or tables(*args))
    assert jobs.csv_export(spark, small_dir, str(tmp_path / "out")).count() > 0
    assert len(calls) == 1

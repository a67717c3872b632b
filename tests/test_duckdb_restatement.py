"""Each job against its independent DuckDB restatement over the same Parquet tables."""

import os

import duckdb
import pytest

from panelcast.plans import duckdb_sql as D
from panelcast.plans import jobs

TABLES = ["accident_sheet", "region_aliases", "territory_members", "region_coordinates", "scenarios", "action_playbook"]

PAIRS = {
    "prepare_panel": D.PANEL_SQL,
    "entity_summary": D.SUMMARY_SQL,
    "period_totals": D.PERIOD_TOTALS_SQL,
    "drop_non_entity_rows": D.DROP_NON_ENTITY_ROWS_SQL,
    "normalize_names": D.NORMALIZE_NAMES_SQL,
    "parse_numbers": D.PARSE_NUMBERS_SQL,
    "classify_entities": D.CLASSIFY_ENTITIES_SQL,
    "unpivot_periods": D.UNPIVOT_PERIODS_SQL,
    "join_measures": D.JOIN_MEASURES_SQL,
    "pivot_periods": D.PIVOT_PERIODS_SQL,
    "lagged_rolling_mean": D.LAGGED_ROLLING_MEAN_SQL,
    "safe_growth": D.SAFE_GROWTH_SQL,
    "entity_extremes": D.ENTITY_EXTREMES_SQL,
    "trend_direction": D.TREND_DIRECTION_SQL,
    "top_n_per_period": D.TOP_N_PER_PERIOD_SQL,
    "growth_volume_matrix": D.GROWTH_VOLUME_MATRIX_SQL,
    "filter_panel": D.FILTER_PANEL_SQL,
    "top_by_volume": D.TOP_BY_VOLUME_SQL,
    "top_by_change": D.TOP_BY_CHANGE_SQL,
    "decliners": D.DECLINERS_SQL,
    "category_distribution": D.CATEGORY_DISTRIBUTION_SQL,
    "contribution_hierarchy": D.CONTRIBUTION_HIERARCHY_SQL,
    "priority_table": D.PRIORITY_TABLE_SQL,
    "priority_kpis": D.PRIORITY_KPIS_SQL,
    "recommendation": D.RECOMMENDATION_SQL,
    "attach_coordinates": D.ATTACH_COORDINATES_SQL,
    "action_playbook": D.ACTION_PLAYBOOK_SQL,
    "period_snapshot": D.PERIOD_SNAPSHOT_SQL,
    "top_by_growth": D.TOP_BY_GROWTH_SQL,
    "category_contribution": D.CATEGORY_CONTRIBUTION_SQL,
    "period_totals_sql": D.PERIOD_TOTALS_SQL_SQL,
    "region_type_totals": D.REGION_TYPE_TOTALS_SQL,
    "drop_missing_values": D.DROP_MISSING_VALUES_SQL,
    "period_change": D.PERIOD_CHANGE_SQL,
    "rolling_mean": D.ROLLING_MEAN_SQL,
    "share_of_total": D.SHARE_OF_TOTAL_SQL,
    "latest_change": D.LATEST_CHANGE_SQL,
    "span_mean_total": D.SPAN_MEAN_TOTAL_SQL,
    "cagr": D.CAGR_SQL,
    "attach_latest": D.ATTACH_LATEST_SQL,
    "risk_score": D.RISK_SCORE_SQL,
    "risk_category": D.RISK_CATEGORY_SQL,
    "attach_risk": D.ATTACH_RISK_SQL,
    "coverage_stats": D.COVERAGE_STATS_SQL,
    "entity_history": D.ENTITY_HISTORY_SQL,
    "entity_vs_average": D.ENTITY_VS_AVERAGE_SQL,
    "forecast_bands": D.FORECAST_BANDS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_db(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_restatement(spark, folder_and_db, name):
    folder, con = folder_and_db
    df = getattr(jobs, name)(spark, folder)
    res = con.execute(PAIRS[name])
    assert [d[0] for d in res.description] == df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert got == want

"""Query entry points: each takes a session and the folder holding the tables.

Every function reads the raw sheet and lookups stored as ``<folder>/<table>.parquet``,
stores the cleaned rows where several steps need them, and returns a DataFrame; no table
is collected. Parameters default to the published report settings (latest year 2023, ten
rows, and so on).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import audit, clean, ranks, reports, reshape, series, summary, totals
from panelcast.models import candidates as cands
from panelcast.models import encoding as enc
from panelcast.models import evaluation
from panelcast.models import features as feat
from panelcast.operators import forecast as fc
from panelcast.plans import backtest
from panelcast.plans import train as train_plan
from panelcast.plans.prepare import (
    PANEL_COLUMNS,
    PanelTables,
    clean_lines,
    measures,
    series_rows,
    stored_panel_from,
)
from panelcast.session import stored
from panelcast.sources import exports as ex
from panelcast.streaming import ingest
from panelcast.sources import store as st
from panelcast.sources.tables import read_lookups, read_sheet, read_table
from panelcast.spec import DEFAULT_LAYOUT, YEARS

LAST_YEAR = YEARS[-1]
FIXED_RMSE = 1834.92  # published holdout RMSE of the selected model, used by fixed-predictor jobs


def _tables(spark: SparkSession, folder: str) -> PanelTables:
    return stored_panel_from(spark, folder)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows (region, region_type, year, accidents, ranking) before series."""
    lk = read_lookups(spark, folder)
    return reshape.drop_missing_values(measures(read_sheet(spark, folder), lk.aliases, lk.members))


# ---- cleaning steps ---------------------------------------------------------------


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.conform_columns(read_sheet(spark, folder))


def drop_non_entity_rows(spark: SparkSession, folder: str) -> DataFrame:
    kept = clean.drop_non_entity_rows(read_sheet(spark, folder))
    return kept.select("row_id", "region_name")


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    lk = read_lookups(spark, folder)
    named = clean_lines(read_sheet(spark, folder), lk.aliases)
    return named.select("row_id", F.col("region_name").alias("raw_name"), "region")


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_numbers(read_sheet(spark, folder))


def classify_entities(spark: SparkSession, folder: str) -> DataFrame:
    lk = read_lookups(spark, folder)
    regions = clean_lines(read_sheet(spark, folder), lk.aliases).select("region").distinct()
    return clean.classify_entities(regions, lk.members).select("region", "region_type")


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    lk = read_lookups(spark, folder)
    named = clean_lines(read_sheet(spark, folder), lk.aliases)
    return reshape.unpivot_periods(named, DEFAULT_LAYOUT, keep=("row_id", "region"))


def join_measures(spark: SparkSession, folder: str) -> DataFrame:
    lk = read_lookups(spark, folder)
    return measures(read_sheet(spark, folder), lk.aliases, lk.members).select(
        "region", "year", "accidents", "ranking"
    )


def drop_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select("region", "year", "accidents", "ranking")


def pivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def melt_series(spark: SparkSession, folder: str, region: str = "Velmora") -> DataFrame:
    beside = reports.entity_vs_average(_rows(spark, folder), region)
    return reshape.melt_series(beside, region)


# ---- series over panel rows ---------------------------------------------------------


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    return series.period_change(_rows(spark, folder)).select(
        "region", "year", "accidents", "prev_year_accidents", "yoy_change", "yoy_pct_change"
    )


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return series.rolling_mean(_rows(spark, folder)).select(
        "region", "year", "rolling_2yr_avg", "rolling_3yr_avg"
    )


def lagged_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return series.lagged_rolling_mean(_rows(spark, folder)).select(
        "region", "year", "lag_2_avg", "lag_3_avg"
    )


def entity_context(spark: SparkSession, folder: str) -> DataFrame:
    ctx = series.entity_context(_rows(spark, folder))
    return ctx.select("region", "year", "region_avg", "region_last", F.col("years_from_start").cast("int"))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return series.share_of_total(_rows(spark, folder)).select(
        "region", "year", "total_accidents", "national_share_pct"
    )


def trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.trend_labels(t.panel, t.summary)


def entity_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return series.entity_extremes(_rows(spark, folder))


def safe_growth(spark: SparkSession, folder: str) -> DataFrame:
    changes = series.period_change(_rows(spark, folder))
    return series.safe_growth(changes).select("region", "year", "yoy_pct_change_safe")


def top_n_per_period(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return reports.top_n_per_period(_rows(spark, folder), n)


def entity_vs_average(spark: SparkSession, folder: str, region: str = "Velmora") -> DataFrame:
    return reports.entity_vs_average(_rows(spark, folder), region)


# ---- the cleaning job's outputs -----------------------------------------------------


def prepare_panel(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Cleans the sheet and stores panel, summary and totals in place of earlier ones.

    The sheet is cleaned once for all three.
    """
    store = store or _store(spark, folder, "panel")
    t = _tables(spark, folder)
    version = st.write_version(spark, store, {"panel": t.panel, "summary": t.summary, "totals": t.totals})
    return spark.read.parquet(f"{store}/{version}/panel").select(*PANEL_COLUMNS)


def entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).summary


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).totals


def period_totals_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    lk = read_lookups(spark, folder)
    rows = series_rows(read_sheet(spark, folder), lk.aliases, lk.members)
    return totals.period_totals(rows, approx_accuracy=accuracy)


def region_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals and shares of States and Union Territories."""
    return totals.region_type_totals(_tables(spark, folder).panel)


def control_total_check(spark: SparkSession, folder: str) -> DataFrame:
    sheet = read_sheet(spark, folder)
    return totals.control_total_check(sheet, _tables(spark, folder).totals)


# ---- summary pieces -----------------------------------------------------------------


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.pivot_periods(_rows(spark, folder))


def latest_change(spark: SparkSession, folder: str) -> DataFrame:
    return summary.latest_change(_wide(spark, folder)).select(
        "region", "latest_accidents", "change_2022_2023", "pct_change_2022_2023"
    )


def span_mean_total(spark: SparkSession, folder: str) -> DataFrame:
    return summary.span_mean_total(_wide(spark, folder)).select("region", "avg_accidents", "total_accidents")


def cagr(spark: SparkSession, folder: str) -> DataFrame:
    return summary.cagr(_wide(spark, folder)).select("region", "cagr_pct")


def attach_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).summary.select("region", "latest_ranking", "latest_share_pct")


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).summary.select("region", "risk_score")


def risk_category(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).summary.select("region", "risk_score", "risk_category")


def attach_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).panel.select("region", "year", "accidents", "risk_score", "risk_category")


# ---- reports ------------------------------------------------------------------------


def growth_volume_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.growth_volume_matrix(_tables(spark, folder).summary)


def entity_scorecard(spark: SparkSession, folder: str, region: str = "Velmora") -> DataFrame:
    t = _tables(spark, folder)
    return reports.entity_scorecard(t.panel, t.summary, region)


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    coords = read_table(spark, folder, "region_coordinates")
    return reports.attach_coordinates(_tables(spark, folder).summary, coords)


FILTER_YEARS = [2021, 2022, 2023]
FILTER_CATEGORIES = ["High", "Moderate"]


def filter_panel(
    spark: SparkSession,
    folder: str,
    regions: list[str] | None = None,
    years: list[int] | None = None,
    categories: list[str] | None = None,
) -> DataFrame:
    years = FILTER_YEARS if years is None else years
    categories = FILTER_CATEGORIES if categories is None else categories
    return reports.filter_panel(_tables(spark, folder).panel, regions or [], years, categories)


def coverage_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_stats(_tables(spark, folder).panel)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_values(_tables(spark, folder).panel)


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.format_measures(_tables(spark, folder).summary)


def headline_kpis(
    spark: SparkSession, folder: str, year: int = LAST_YEAR, categories: list[str] | None = None
) -> DataFrame:
    t = _tables(spark, folder)
    cats = ["Very High", "High"] if categories is None else categories
    return reports.headline_kpis(t.panel, t.summary, year, cats)


def period_snapshot(spark: SparkSession, folder: str, year: int = LAST_YEAR) -> DataFrame:
    t = _tables(spark, folder)
    return reports.period_snapshot(t.panel, t.summary, year)


def top_by_growth(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    return reports.top_by_growth(_tables(spark, folder).summary, n)


def top_by_volume(spark: SparkSession, folder: str, year: int = LAST_YEAR, n: int = 10) -> DataFrame:
    return reports.top_by_volume(_tables(spark, folder).panel, year, n)


def top_by_change(spark: SparkSession, folder: str, year: int = LAST_YEAR, n: int = 10) -> DataFrame:
    return reports.top_by_change(_tables(spark, folder).panel, year, n)


def decliners(spark: SparkSession, folder: str, year: int = LAST_YEAR) -> DataFrame:
    return reports.decliners(_tables(spark, folder).panel, year)


def entity_history(spark: SparkSession, folder: str, region: str = "Velmora") -> DataFrame:
    return reports.entity_history(_tables(spark, folder).panel, region)


def category_contribution(spark: SparkSession, folder: str, year: int = LAST_YEAR) -> DataFrame:
    return reports.category_contribution(_tables(spark, folder).panel, year)


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_distribution(_tables(spark, folder).summary)


def contribution_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contribution_hierarchy(_tables(spark, folder).summary)


def priority_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.priority_table(_tables(spark, folder).summary)


def priority_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.priority_kpis(_tables(spark, folder).summary)


def recommendation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recommendation(_tables(spark, folder).summary)


def action_playbook(spark: SparkSession, folder: str) -> DataFrame:
    playbook = read_table(spark, folder, "action_playbook")
    return reports.action_playbook(_tables(spark, folder).summary, playbook)


# ---- forecasts with the fixed predictor ----------------------------------------------


def forecast_seed(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_seed(_tables(spark, folder).panel)


def _fixed_forecast(panel: DataFrame, regions: list[str] | None = None,
                    steps: int = 5, relative: bool = False) -> DataFrame:
    seed = fc.forecast_seed(panel)
    if regions is not None:
        seed = seed.where(F.col("region").isin(*regions))
    return fc.recursive_forecast(
        seed,
        fc.FixedLinearPredictor(),
        steps=steps,
        rmse=FIXED_RMSE,
        first_year=YEARS[0],
        start_year=None if relative else LAST_YEAR + 1,
    )


def recursive_forecast_fixed(spark: SparkSession, folder: str) -> DataFrame:
    return _fixed_forecast(_tables(spark, folder).panel)


def forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_bands(_tables(spark, folder).panel, FIXED_RMSE)


COMPARE_REGIONS = ["Velmora", "Ostrand and Pell", "Brannock Fields", "Tarnwick"]


def forecast_compare(
    spark: SparkSession, folder: str, regions: list[str] | None = None, horizon: int = 3
) -> DataFrame:
    chosen = COMPARE_REGIONS if regions is None else regions
    fc.check_compare_selection(chosen)
    return _fixed_forecast(_tables(spark, folder).panel, regions=chosen, steps=horizon)


def region_outlook(spark: SparkSession, folder: str, region: str = "Tarnwick") -> DataFrame:
    return _fixed_forecast(_tables(spark, folder).panel, regions=[region], steps=3, relative=True)


def scenario_forecast(spark: SparkSession, folder: str) -> DataFrame:
    scenarios = read_table(spark, folder, "scenarios")
    return fc.scenario_forecast(_fixed_forecast(_tables(spark, folder).panel), scenarios, LAST_YEAR)


def stack_series(
    spark: SparkSession, folder: str, region: str = "Velmora", scenario_id: int = 2
) -> DataFrame:
    panel = _tables(spark, folder).panel
    actual = panel.where(F.col("region") == region)
    base = _fixed_forecast(panel, regions=[region])
    scenarios = read_table(spark, folder, "scenarios").where(F.col("scenario_id") == scenario_id)
    scen = fc.scenario_forecast(base, scenarios, LAST_YEAR)
    return fc.stack_series(actual, base, scen)


def rank_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes each region's rank in its jurisdiction's sheet and reports disagreements."""
    return ranks.rank_check(clean_lines(read_sheet(spark, folder), read_lookups(spark, folder).aliases))


def sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the sheet's cells that cleaning would lose or that contradict other cells."""
    return audit.sheet_audit(clean_lines(read_sheet(spark, folder), read_lookups(spark, folder).aliases))


def lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Finds territory and coordinate entries without a region, and the region they may mean."""
    lk = read_lookups(spark, folder)
    tables = {"territory_members": lk.members, "region_coordinates": read_table(spark, folder, "region_coordinates")}
    return audit.lookup_gaps(clean_lines(read_sheet(spark, folder), lk.aliases), tables)


# ---- stored tables, exports and the relational fact table ---------------------------


def _store(spark: SparkSession, folder: str, kind: str) -> str:
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return st.default_store(spark, f"{kind}-{key}")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return ex.profile_table(read_table(spark, folder, "accident_sheet"))


def materialize_if_missing(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The stored panel when panel, summary and totals are all stored; else rebuild all three."""
    store = store or _store(spark, folder, "panel")
    names = ["panel", "summary", "totals"]
    stored = st.read_version(spark, store, names, verify=True)
    if stored is None:
        return prepare_panel(spark, folder, store)
    return stored["panel"].select(*PANEL_COLUMNS)


def csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the filtered panel and the forecast as header CSV; return the panel export."""
    out = out or _store(spark, folder, "export")
    panel = _tables(spark, folder).panel
    panel_rows = reports.filter_panel(panel, [], FILTER_YEARS, FILTER_CATEGORIES)
    ex.write_csv(panel_rows, f"{out}/panel")
    ex.write_csv(_fixed_forecast(panel), f"{out}/forecast")
    return ex.read_csv(spark, f"{out}/panel", panel_rows.schema)


def load_fact_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the fact table (replacing it), check its constraints and read it back.

    Rows that break a constraint stay in the table and are listed in a table beside it,
    which has the same name with ``-breaches`` at the end.
    """
    path = path or _fact_path(spark, folder)
    ex.write_fact_table(_tables(spark, folder).panel, path)
    fact = spark.read.parquet(path)
    ex.check_constraints(fact).write.mode("overwrite").parquet(f"{path}-breaches")
    return fact


def _fact_path(spark: SparkSession, folder: str) -> str:
    return f"{_store(spark, folder, 'fact')}/accidents_state_year"


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the fact table and lists its rows that break a constraint."""
    load_fact_table(spark, folder)
    return spark.read.parquet(f"{_fact_path(spark, folder)}-breaches")


def period_totals_sql(spark: SparkSession, folder: str) -> DataFrame:
    fact = load_fact_table(spark, folder)
    view = f"fact_{hashlib.sha1(folder.encode()).hexdigest()[:8]}"
    fact.createOrReplaceTempView(view)
    return totals.period_totals_sql(spark, view)


# ---- model table, encodings and regressors -----------------------------------------

TEST_YEAR = LAST_YEAR


def make_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.make_features(_tables(spark, folder).panel)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.point_in_time_features(_tables(spark, folder).panel)


def _split(spark: SparkSession, folder: str, test_year: int = TEST_YEAR) -> DataFrame:
    """The labelled model table, stored once: counting its sides and fitting each read it."""
    features = feat.make_features(_tables(spark, folder).panel)
    return feat.time_split(stored(features, "features"), test_year)


def time_split(spark: SparkSession, folder: str, test_year: int = TEST_YEAR) -> DataFrame:
    return _split(spark, folder, test_year).select("region", "year", "split")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    rows = _split(spark, folder)
    train = rows.where(F.col("split") == "train")
    return enc.one_hot_slots(rows, train, list(feat.CATEGORICAL), ["region", "year"])


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    rows = _split(spark, folder)
    encoder = enc.InputEncoder(list(feat.NUMERIC), []).fit(rows.where(F.col("split") == "train"))
    return enc.standard_scale_rows(rows, encoder, ["region", "year"])


def _holdout(spark: SparkSession, folder: str, name: str, **overrides) -> DataFrame:
    rows = _split(spark, folder)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = cands.build_model(name, **overrides).fit(train)
    return model.transform(test).select("region", "year", "accidents", "prediction")


def build_model(spark: SparkSession, folder: str, name: str = cands.RIDGE) -> DataFrame:
    """Holdout predictions of the candidate built by name (unknown names raise)."""
    return _holdout(spark, folder, name)


def ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder, cands.RIDGE)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder, cands.RANDOM_FOREST)


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder, cands.GRADIENT_BOOSTING)


def extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout(spark, folder, cands.EXTRA_TREES)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of the model-free predictor 0.5 prev + 0.25 mean2 + 0.25 mean3."""
    test = _split(spark, folder).where(F.col("split") == "test")
    scored = fc.FixedLinearPredictor().predict(test)
    return evaluation.regression_metrics(scored, "fixed")


def _training_run(spark: SparkSession, folder: str, reuse: bool = True) -> train_plan.TrainingRun:
    """The stored run trained on exactly the present panel; trains and stores one if absent."""
    panel = stored(_tables(spark, folder).panel, "panel")
    store = _store(spark, folder, "model")
    run = train_plan.stored_run(spark, store, train_plan.panel_fingerprint(panel)) if reuse else None
    return run or train_plan.train_and_forecast(panel, store)


def train_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole modelling job (always trains) and return its forecast."""
    return _training_run(spark, folder, reuse=False).forecast


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return _training_run(spark, folder).leaderboard


def forecast_all(spark: SparkSession, folder: str) -> DataFrame:
    return _training_run(spark, folder).forecast


def metrics_record(spark: SparkSession, folder: str) -> DataFrame:
    """The run record as written by the modelling job, read back with its fixed schema."""
    return _training_run(spark, folder).metrics


def refit_best(spark: SparkSession, folder: str) -> DataFrame:
    """The refitted winner's predictions on every feature row, with the reported scores."""
    run = _training_run(spark, folder)
    rows = feat.make_features(_tables(spark, folder).panel)
    scored = run.model.transform(rows).select("region", "year", "accidents", "prediction")
    return scored.crossJoin(F.broadcast(run.metrics.select("selected_model", "rmse")))


def load_or_train(spark: SparkSession, folder: str) -> DataFrame:
    """The stored (or freshly trained) model's metrics record."""
    _, metrics = train_plan.load_or_train(_tables(spark, folder).panel, _store(spark, folder, "model"))
    return metrics


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning, then training and forecasting; stops at the first failing stage."""
    panel = prepare_panel(spark, folder, store=_store(spark, folder, "stages-panel"))
    return train_plan.train_and_forecast(panel, _store(spark, folder, "stages-model")).forecast


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far each candidate's forecasts from 2020, 2021 and 2022 would have missed up to 2023."""
    return backtest.forecast_backtest(_rows(spark, folder), list(YEARS[1:-1]), LAST_YEAR)


# ---- streaming ingestion ------------------------------------------------------------


def sheet_ingest_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    lk = read_lookups(spark, folder)
    store = store or _store(spark, folder, "stream-panel")
    return ingest.sheet_ingest_stream(spark, ingest.sheet_files(folder), store, lk.aliases, lk.members)


def period_totals_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    lk = read_lookups(spark, folder)
    store = store or _store(spark, folder, "stream-totals")
    return ingest.period_totals_stream(spark, ingest.sheet_files(folder), store, lk.aliases)

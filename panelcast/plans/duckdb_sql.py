"""The cleaning job and its reports restated as DuckDB SQL over the raw tables.

These statements are an independent second implementation of the panel, summary and
totals: tests run them in DuckDB over the same Parquet tables and compare the results
with the Spark jobs row for row. Each constant is named for the table it computes and
expects the raw tables as views under their own names (accident_sheet, region_aliases,
territory_members, ...).
"""

from __future__ import annotations

from panelcast.functions.text import WS_CLASS
from panelcast.spec import YEARS


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    d = f"replace({t}, ',', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN lower({t}) IN ('', 'na', 'nan', 'none', '-') THEN NULL "
        f"WHEN regexp_full_match({d}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({d} AS DOUBLE) "
        f"ELSE NULL END)"
    )


def _r2(x: str) -> str:
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100 + 0.0)"


def _unpivot_lines() -> str:
    parts = [
        f"SELECT region, region_type, {y} AS year, {_num(f'accidents_{y}')} AS acc, "
        f"{_num(f'ranking_{y}')} AS rnk FROM first_lines"
        for y in YEARS
    ]
    return " UNION ALL ".join(parts)


PANEL_CTES = f"""
kept AS (
  SELECT *, {_trim("regexp_replace(region_name, '[#*]', '', 'g')")} AS clean
  FROM accident_sheet
  WHERE region_name IS NOT NULL AND lower({_trim('region_name')}) <> 'all regions'
),
named AS (
  SELECT k.*, coalesce(a.name, k.clean) AS region
  FROM kept k LEFT JOIN region_aliases a ON a.raw_name = k.clean
),
first_lines AS (
  SELECT n.*, CASE WHEN EXISTS (SELECT 1 FROM territory_members m WHERE m.name = n.region)
                   THEN 'Union Territory' ELSE 'State' END AS region_type
  FROM named n
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 1
),
long_rows AS ({_unpivot_lines()}),
rows AS (
  SELECT region, region_type, CAST(year AS INTEGER) AS year,
         CAST(round_even(acc, 0) AS BIGINT) AS accidents,
         CAST(round_even(rnk, 0) AS BIGINT) AS ranking
  FROM long_rows WHERE acc IS NOT NULL
),
series AS (
  SELECT *,
    lag(accidents) OVER w AS prev_year_accidents,
    accidents - lag(accidents) OVER w AS yoy_change,
    {_r2("avg(accidents) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)")} AS rolling_2yr_avg,
    {_r2("avg(accidents) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")} AS rolling_3yr_avg,
    CAST(sum(accidents) OVER (PARTITION BY year) AS BIGINT) AS total_accidents
  FROM rows
  WINDOW w AS (PARTITION BY region ORDER BY year)
),
base AS (
  SELECT *,
    CASE WHEN prev_year_accidents <> 0
         THEN {_r2("yoy_change / prev_year_accidents * 100")} END AS yoy_pct_change,
    CASE WHEN total_accidents <> 0
         THEN {_r2("accidents / total_accidents * 100")} END AS national_share_pct,
    CASE WHEN yoy_change > 0 THEN 'Increasing' WHEN yoy_change < 0 THEN 'Decreasing'
         ELSE 'Stable' END AS trend_direction
  FROM series
),
wide AS (
  SELECT region, region_type,
    {", ".join(f"CAST(sum(CASE WHEN year = {y} THEN accidents END) AS BIGINT) AS y{y}" for y in YEARS)},
    max(CASE WHEN year = {YEARS[-1]} THEN ranking END) AS latest_ranking,
    max(CASE WHEN year = {YEARS[-1]} THEN national_share_pct END) AS latest_share_pct,
    {_r2("avg(accidents)")} AS avg_accidents,
    CAST(sum(accidents) AS BIGINT) AS total_accidents,
    CAST(arg_min(year, (-accidents, year)) AS INTEGER) AS peak_year,
    max(accidents) AS peak_accidents,
    CAST(arg_min(year, (accidents, year)) AS INTEGER) AS lowest_year,
    min(accidents) AS lowest_accidents
  FROM base GROUP BY region, region_type
),
measured AS (
  SELECT *, y2023 - y2022 AS change_2022_2023,
    CASE WHEN y2022 <> 0 THEN {_r2("(y2023 - y2022) / y2022 * 100")} END AS pct_change_2022_2023,
    y2023 AS latest_accidents,
    CASE WHEN y2019 IS NOT NULL AND y2019 <> 0 AND y2023 IS NOT NULL
         THEN {_r2("(pow(y2023 / y2019, 1.0 / 4) - 1) * 100")} END AS cagr_pct,
    (y2022 = 0 AND y2023 > 0) AS from_zero
  FROM wide
),
maxima AS (
  SELECT max(CAST(latest_accidents AS DOUBLE)) AS lmax, max(latest_share_pct) AS hmax FROM measured
),
scored AS (
  SELECT m.*,
    CASE WHEN latest_accidents IS NULL THEN NULL ELSE {_r2(
        "(CASE WHEN lmax IS NULL OR lmax = 0 THEN 0.0 ELSE latest_accidents / lmax * 60 END)"
        " + ((CASE WHEN coalesce(from_zero, false) THEN 50.0"
        " ELSE least(greatest(coalesce(pct_change_2022_2023, 0.0), -50.0), 50.0) END) + 50) / 100 * 25"
        " + (CASE WHEN hmax IS NULL OR hmax = 0 THEN 0.0"
        " ELSE coalesce(latest_share_pct, 0.0) / hmax * 15 END)")} END AS risk_score
  FROM measured m CROSS JOIN maxima
),
summary AS (
  SELECT region, region_type, y2019, y2020, y2021, y2022, y2023, change_2022_2023,
    pct_change_2022_2023, avg_accidents, latest_accidents, cagr_pct, total_accidents,
    latest_ranking, latest_share_pct, peak_year, peak_accidents, lowest_year,
    lowest_accidents, risk_score,
    CASE WHEN risk_score IS NULL THEN 'Unknown' WHEN risk_score >= 75 THEN 'Very High'
         WHEN risk_score >= 55 THEN 'High' WHEN risk_score >= 35 THEN 'Moderate'
         ELSE 'Low' END AS risk_category,
    CASE WHEN change_2022_2023 > 0 THEN 'Increasing' WHEN change_2022_2023 < 0
         THEN 'Decreasing' ELSE 'Stable' END AS trend_direction,
    from_zero
  FROM scored
),
panel AS (
  SELECT b.region, b.region_type, b.year, b.accidents, b.ranking, b.prev_year_accidents,
    b.yoy_change, b.yoy_pct_change, b.rolling_2yr_avg, b.rolling_3yr_avg, b.total_accidents,
    b.national_share_pct, b.trend_direction, s.risk_score, s.risk_category
  FROM base b LEFT JOIN summary s USING (region)
),
year_totals AS (
  SELECT year, CAST(sum(accidents) AS BIGINT) AS total_accidents,
    avg(accidents) AS avg_region_accidents,
    quantile_cont(accidents, 0.5) AS median_region_accidents,
    count(*) AS reporting_regions
  FROM panel GROUP BY year
),
totals AS (
  SELECT year, total_accidents, avg_region_accidents, median_region_accidents,
    reporting_regions,
    total_accidents - lag(total_accidents) OVER (ORDER BY year) AS total_yoy_change,
    CASE WHEN lag(total_accidents) OVER (ORDER BY year) <> 0 THEN {_r2(
        "(total_accidents - lag(total_accidents) OVER (ORDER BY year))"
        " / lag(total_accidents) OVER (ORDER BY year) * 100")} END AS total_yoy_pct_change
  FROM year_totals
)
"""


def with_panel(select: str) -> str:
    """A statement over the panel CTEs (panel, summary, totals, base, rows, ...)."""
    return f"WITH {PANEL_CTES} {select}"


PANEL_SQL = with_panel("SELECT * FROM panel")
SUMMARY_SQL = with_panel("SELECT * EXCLUDE (from_zero) FROM summary")
PERIOD_TOTALS_SQL = with_panel("SELECT * FROM totals")


def _unpivot_kept() -> str:
    parts = [
        f"SELECT row_id, region, {y} AS year, {_num(f'accidents_{y}')} AS accidents, "
        f"{_num(f'ranking_{y}')} AS ranking FROM named"
        for y in YEARS
    ]
    return " UNION ALL ".join(parts)


# Cleaning steps.
DROP_NON_ENTITY_ROWS_SQL = with_panel("SELECT row_id, region_name FROM kept")
NORMALIZE_NAMES_SQL = with_panel("SELECT row_id, region_name AS raw_name, region FROM named")
PARSE_NUMBERS_SQL = "SELECT row_id, column_name, cell, " + _num("cell") + " AS value FROM (" + " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, {c} AS cell FROM accident_sheet"
    for c in [f"accidents_{y}" for y in YEARS] + [f"ranking_{y}" for y in YEARS]
) + ")"
CLASSIFY_ENTITIES_SQL = with_panel(
    "SELECT DISTINCT region, CASE WHEN region IN (SELECT name FROM territory_members) "
    "THEN 'Union Territory' ELSE 'State' END AS region_type FROM named"
)
UNPIVOT_PERIODS_SQL = with_panel(
    f"SELECT row_id, region, CAST(year AS INTEGER) AS year, accidents, ranking FROM ({_unpivot_kept()})"
)
JOIN_MEASURES_SQL = with_panel(
    "SELECT region, CAST(year AS INTEGER) AS year, acc AS accidents, rnk AS ranking FROM long_rows"
)
DROP_MISSING_VALUES_SQL = with_panel("SELECT region, year, accidents, ranking FROM rows")
PIVOT_PERIODS_SQL = with_panel("SELECT region, region_type, y2019, y2020, y2021, y2022, y2023 FROM wide")

# Per-region series.
PERIOD_CHANGE_SQL = with_panel(
    "SELECT region, year, accidents, prev_year_accidents, yoy_change, yoy_pct_change FROM base"
)
ROLLING_MEAN_SQL = with_panel("SELECT region, year, rolling_2yr_avg, rolling_3yr_avg FROM base")
LAGGED_ROLLING_MEAN_SQL = with_panel(
    "SELECT region, year, avg(accidents) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS lag_2_avg, "
    "avg(accidents) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS lag_3_avg FROM rows "
    "WINDOW w AS (PARTITION BY region ORDER BY year)"
)
SHARE_OF_TOTAL_SQL = with_panel("SELECT region, year, total_accidents, national_share_pct FROM base")
SAFE_GROWTH_SQL = with_panel(
    "SELECT region, year, least(greatest(coalesce(yoy_pct_change, 0.0), -80.0), 120.0) "
    "AS yoy_pct_change_safe FROM base"
)
ENTITY_EXTREMES_SQL = with_panel(
    "SELECT region, peak_year, peak_accidents, lowest_year, lowest_accidents FROM wide"
)
TREND_DIRECTION_SQL = with_panel(
    "SELECT b.region, b.year, b.trend_direction, s.trend_direction AS summary_trend "
    "FROM base b JOIN summary s USING (region)"
)
TOP_N_PER_PERIOD_SQL = with_panel(
    "SELECT year AS accident_year, CAST(r AS INTEGER) AS accident_rank, region AS state_name, accidents "
    "FROM (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY accidents DESC) AS r FROM rows) "
    "WHERE r <= 3"
)

# Summary pieces.
LATEST_CHANGE_SQL = with_panel(
    "SELECT region, latest_accidents, change_2022_2023, pct_change_2022_2023 FROM summary"
)
SPAN_MEAN_TOTAL_SQL = with_panel("SELECT region, avg_accidents, total_accidents FROM summary")
CAGR_SQL = with_panel("SELECT region, cagr_pct FROM summary")
ATTACH_LATEST_SQL = with_panel("SELECT region, latest_ranking, latest_share_pct FROM summary")
RISK_SCORE_SQL = with_panel("SELECT region, risk_score FROM summary")
RISK_CATEGORY_SQL = with_panel("SELECT region, risk_score, risk_category FROM summary")
ATTACH_RISK_SQL = with_panel("SELECT region, year, accidents, risk_score, risk_category FROM panel")

# Reports.
GROWTH_VOLUME_MATRIX_SQL = with_panel(
    "SELECT region, pct_change_2022_2023, latest_accidents, latest_share_pct, risk_category, "
    "CAST(sign(pct_change_2022_2023) AS INTEGER) AS growth_sign FROM summary"
)
COVERAGE_STATS_SQL = with_panel(
    "SELECT min(year) AS first_year, max(year) AS last_year, count(DISTINCT region) AS regions, "
    "count(*) AS rows FROM panel"
)
FILTER_PANEL_SQL = with_panel(
    "SELECT * FROM panel WHERE year IN (2021, 2022, 2023) AND risk_category IN ('High', 'Moderate')"
)
TOP_BY_VOLUME_SQL = with_panel(
    "SELECT region AS state_name, region_type, accidents, ranking, national_share_pct, risk_category, "
    "risk_score FROM panel WHERE year = 2023 ORDER BY accidents DESC, region LIMIT 10"
)
TOP_BY_CHANGE_SQL = with_panel(
    "SELECT region AS state_name, accidents AS accidents_2023, prev_year_accidents AS accidents_2022, "
    "yoy_change, yoy_pct_change, risk_category FROM panel WHERE year = 2023 "
    "ORDER BY yoy_change DESC NULLS LAST, region LIMIT 10"
)
DECLINERS_SQL = with_panel(
    "SELECT row_number() OVER (ORDER BY yoy_change, region) AS position, region AS state_name, "
    "accidents AS accidents_2023, prev_year_accidents AS accidents_2022, yoy_change, yoy_pct_change "
    "FROM panel WHERE year = 2023 AND yoy_change < 0"
)
ENTITY_HISTORY_SQL = with_panel(
    "SELECT region AS state_name, year AS accident_year, accidents, yoy_change, yoy_pct_change, "
    "rolling_2yr_avg, rolling_3yr_avg, ranking FROM panel WHERE region = 'Velmora'"
)
CATEGORY_DISTRIBUTION_SQL = with_panel(
    "SELECT risk_category, count(DISTINCT region) AS regions, "
    "count(DISTINCT region) * 100.0 / (SELECT count(DISTINCT region) FROM summary) AS pct "
    "FROM summary GROUP BY risk_category"
)
CONTRIBUTION_HIERARCHY_SQL = with_panel(
    "SELECT 2 AS level, risk_category, region, latest_accidents AS value FROM summary "
    "UNION ALL SELECT 1, risk_category, NULL, CAST(sum(latest_accidents) AS BIGINT) FROM summary "
    "GROUP BY risk_category "
    "UNION ALL SELECT 0, NULL, NULL, CAST(sum(latest_accidents) AS BIGINT) FROM summary"
)
PRIORITY_TABLE_SQL = with_panel(
    "SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, latest_accidents DESC NULLS LAST, "
    "region) AS priority_rank, region, latest_accidents, change_2022_2023, pct_change_2022_2023, "
    "latest_share_pct, risk_score, risk_category FROM summary"
)
PRIORITY_KPIS_SQL = with_panel(
    "SELECT (SELECT region FROM summary WHERE risk_score IS NOT NULL "
    "ORDER BY risk_score DESC, region LIMIT 1) AS top_region, "
    "(SELECT max(risk_score) FROM summary) AS top_score, "
    "count(DISTINCT region) FILTER (WHERE trend_direction = 'Increasing') AS increasing_regions, "
    "count(DISTINCT region) FILTER (WHERE pct_change_2022_2023 < 0) AS negative_growth_regions "
    "FROM summary"
)
RECOMMENDATION_SQL = with_panel(
    "SELECT region, rule, CASE rule WHEN 1 THEN 'immediate priority' WHEN 2 THEN 'keep close watch' "
    "WHEN 3 THEN 'investigate increase' ELSE 'routine monitoring' END AS label, "
    "region || ': ' || CASE rule WHEN 1 THEN 'immediate priority' WHEN 2 THEN 'keep close watch' "
    "WHEN 3 THEN 'investigate increase' ELSE 'routine monitoring' END AS message FROM ("
    "SELECT region, CAST(CASE "
    "WHEN risk_category IN ('High', 'Very High') AND trend_direction = 'Increasing' THEN 1 "
    "WHEN risk_category IN ('High', 'Very High') AND trend_direction = 'Decreasing' THEN 2 "
    "WHEN pct_change_2022_2023 > 10 OR coalesce(from_zero, false) THEN 3 ELSE 4 END AS INTEGER) AS rule "
    "FROM summary)"
)
ENTITY_VS_AVERAGE_SQL = with_panel(
    "SELECT year, accidents, region_average FROM (SELECT region, year, accidents, "
    "avg(accidents) OVER (PARTITION BY year) AS region_average FROM rows) WHERE region = 'Velmora'"
)
ATTACH_COORDINATES_SQL = with_panel(
    "SELECT s.region, c.lat, c.lon, s.latest_accidents, s.risk_category "
    "FROM summary s JOIN region_coordinates c ON c.name = s.region"
)
ACTION_PLAYBOOK_SQL = with_panel(
    "SELECT s.region, s.risk_category, p.step, p.action FROM summary s "
    "LEFT JOIN (SELECT DISTINCT risk_category, step, action FROM action_playbook) p "
    "ON p.risk_category = s.risk_category"
)
PERIOD_SNAPSHOT_SQL = with_panel(
    "SELECT p.region, p.region_type, p.accidents, p.trend_direction AS year_trend, s.latest_accidents, "
    "s.change_2022_2023, s.pct_change_2022_2023, s.latest_share_pct, s.risk_score, s.risk_category, "
    "s.trend_direction AS summary_trend, s.latest_ranking FROM panel p "
    "LEFT JOIN summary s ON s.region = p.region AND s.region_type = p.region_type WHERE p.year = 2023"
)
TOP_BY_GROWTH_SQL = with_panel(
    "SELECT region, pct_change_2022_2023, latest_accidents, risk_category FROM summary "
    "ORDER BY pct_change_2022_2023 DESC NULLS LAST, region LIMIT 12"
)
FORECAST_BANDS_SQL = with_panel(
    "SELECT region, year, h, pred, CAST(greatest(0, round_even(pred - band, 0)) AS BIGINT) AS lower, "
    "CAST(greatest(greatest(0, round_even(pred - band, 0)), round_even(pred + band, 0)) AS BIGINT) AS upper "
    "FROM (SELECT region, year, CAST(h AS INTEGER) AS h, accidents AS pred, "
    "greatest(1834.92 * (1 + 0.12 * h), 0.06 * accidents) AS band "
    "FROM rows, range(1, 6) t(h))"
)

# Decimal rounding half away from zero is done in integer arithmetic (all values are
# non-negative counts), because DuckDB divides decimals as doubles.
PERIOD_TOTALS_SQL_SQL = with_panel(
    "SELECT year AS accident_year, CAST(sum(accidents) AS BIGINT) AS total_accidents, "
    "CAST(CAST((sum(accidents) * 200 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01 "
    "AS DECIMAL(18, 2)) AS avg_accidents_per_region FROM panel GROUP BY year"
)
CATEGORY_CONTRIBUTION_SQL = with_panel(
    "SELECT risk_category, regions, total_accidents, "
    "CAST(CAST((total_accidents * 20000 + grand) // (2 * grand) AS DECIMAL(38, 0)) * 0.01 "
    "AS DECIMAL(18, 2)) AS contribution_pct FROM ("
    "SELECT risk_category, count(*) AS regions, CAST(sum(accidents) AS BIGINT) AS total_accidents, "
    "sum(sum(accidents)) OVER () AS grand FROM panel WHERE year = 2023 GROUP BY risk_category)"
)

REGION_TYPE_TOTALS_SQL = with_panel(
    "SELECT year, region_type, count(*) AS regions, CAST(sum(accidents) AS BIGINT) AS total_accidents, "
    "CASE WHEN sum(sum(accidents)) OVER (PARTITION BY year) <> 0 THEN "
    + _r2("sum(accidents) / sum(sum(accidents)) OVER (PARTITION BY year) * 100")
    + " END AS share_pct FROM panel GROUP BY year, region_type"
)

"""The cleaning job: raw wide sheet to region-year panel, region summary and yearly totals.

Plan shape: the sheet is filtered and its names cleaned with column expressions, the
alias lookup is an equi-join, and one hash aggregate keeps the first line of every
region. After that the data is unpivoted in place, and everything per region (lags,
moving means, the summary) shares one shuffle on region. Yearly totals are a partial
aggregate with one row per year, joined back by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.labels import trend_direction
from panelcast.operators.clean import (
    classify_entities,
    drop_non_entity_rows,
    first_line_per_region,
    normalize_names,
    require_columns,
)
from panelcast.operators.reshape import drop_missing_values, unpivot_periods
from panelcast.operators.series import period_change, rolling_mean, share_of_total
from panelcast.operators.summary import attach_risk, entity_summary
from panelcast.operators.totals import period_totals
from panelcast.session import stored
from panelcast.sources.tables import read_lookups, read_sheet
from panelcast.spec import DEFAULT_LAYOUT, DEFAULT_WEIGHTS, RiskWeights, SheetLayout

PANEL_COLUMNS = [
    "region",
    "region_type",
    "year",
    "accidents",
    "ranking",
    "prev_year_accidents",
    "yoy_change",
    "yoy_pct_change",
    "rolling_2yr_avg",
    "rolling_3yr_avg",
    "total_accidents",
    "national_share_pct",
    "trend_direction",
    "risk_score",
    "risk_category",
]


@dataclass(frozen=True)
class PanelTables:
    """The three outputs of the cleaning job."""

    panel: DataFrame
    summary: DataFrame
    totals: DataFrame


def clean_lines(
    sheet: DataFrame,
    aliases: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Region lines of the sheet with their clean name (repeats still present)."""
    require_columns(sheet, layout.name_col)
    return normalize_names(drop_non_entity_rows(sheet, layout), aliases, layout)


def region_lines(
    sheet: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """One line per clean region (the first one listed), typed by membership."""
    first = first_line_per_region(clean_lines(sheet, aliases, layout), layout)
    return classify_entities(first, members)


def measures(
    sheet: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Counts and ranks per region and year, null counts included."""
    lines = region_lines(sheet, aliases, members, layout)
    return unpivot_periods(lines, layout, keep=("region", "region_type"))


def series_rows(
    sheet: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Panel rows (region-years with a count) with the measures of their region's series."""
    rows = drop_missing_values(measures(sheet, aliases, members, layout))
    return rolling_mean(period_change(rows))


def base_panel(series: DataFrame) -> DataFrame:
    """The rows of ``series_rows`` with their shares and trends."""
    rows = share_of_total(series)
    return rows.withColumn("trend_direction", trend_direction("yoy_change"))


def build_panel(
    sheet: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> PanelTables:
    """Panel, summary and totals as lazy DataFrames over the given sheet."""
    return tables_of(base_panel(series_rows(sheet, aliases, members, layout)), layout, weights)


def tables_of(
    base: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT, weights: RiskWeights = DEFAULT_WEIGHTS, **kw
) -> PanelTables:
    """Panel, summary and totals from the rows of ``base_panel``; see ``entity_summary`` for more options."""
    summary = entity_summary(base, layout.years, weights, **kw)
    panel = attach_risk(base, summary).select(*PANEL_COLUMNS)
    totals = period_totals(base)
    return PanelTables(panel=panel, summary=summary, totals=totals)


def build_panel_from(spark: SparkSession, folder: str, **kw) -> PanelTables:
    """Panel, summary and totals from the tables stored in ``folder``."""
    lookups = read_lookups(spark, folder)
    return build_panel(read_sheet(spark, folder), lookups.aliases, lookups.members, **kw)


def stored_panel_from(spark: SparkSession, folder: str) -> PanelTables:
    """The tables of ``build_panel_from`` over rows that are cleaned, grouped and stored only once.

    Totals, shares and risk scores each need all rows, so a lazy panel would clean the
    sheet again for every one of them, and group its rows again for each use of a score.
    """
    lookups = read_lookups(spark, folder)
    series = series_rows(read_sheet(spark, folder), lookups.aliases, lookups.members)
    return tables_of(base_panel(stored(series, "panel-rows")), keep=lambda grouped: stored(grouped, "region-groups"))

"""Cleaning of the raw wide sheet: required columns, non-region lines, names, numbers.

All steps are column expressions or equi-joins, so they run in whole-stage code and
scale with the sheet. Lookups (aliases, territory members) are caller data that grow
with the sheet; the joins carry no broadcast hint, so the planner broadcasts them only
when their measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import clean_region_name, parse_number, strip_ws
from panelcast.spec import DEFAULT_LAYOUT, SheetLayout

# Context columns a sheet may lack, with the values used when absent.
CONTEXT_DEFAULTS: dict[str, object] = {
    "region_type": "State",
    "risk_score": 50.0,
    "risk_category": "Moderate",
}


class MissingColumnError(ValueError):
    """Raised when a required column is absent from an input table."""


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"required column(s) missing: {', '.join(missing)}")


def conform_columns(
    sheet: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Fail without the name column; add absent context columns with their defaults.

    Columns already present keep their values. Absent optional count or rank columns
    are skipped, never invented.
    """
    require_columns(sheet, layout.name_col)
    defaults = CONTEXT_DEFAULTS if defaults is None else defaults
    added = {k: F.lit(v) for k, v in defaults.items() if k not in sheet.columns}
    return sheet.withColumns(added) if added else sheet


def is_total_line(name, layout: SheetLayout = DEFAULT_LAYOUT):
    """True on a total line: the name, trimmed and lower-cased, is the total label."""
    return F.lower(strip_ws(name)) == layout.total_label


def drop_non_entity_rows(sheet: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Remove footnote lines (no name) and total lines; every region line stays."""
    require_columns(sheet, layout.name_col)
    name = F.col(layout.name_col)
    return sheet.where(name.isNotNull() & ~is_total_line(name, layout))


def normalize_names(
    lines: DataFrame,
    aliases: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    out_col: str = "region",
) -> DataFrame:
    """Add the clean region name: marks deleted, trimmed, then the exact alias applied.

    Names without an alias pass through unchanged; matching is exact (case and inner
    spaces count). ``aliases`` has ``raw_name`` (unique) and ``name``.
    """
    alias = aliases.select(
        F.col("raw_name").alias("_alias_raw"), F.col("name").alias("_alias_name")
    )
    cleaned = lines.withColumn("_clean", clean_region_name(F.col(layout.name_col)))
    return (
        cleaned.join(alias, cleaned["_clean"] == alias["_alias_raw"], "left")
        .withColumn(out_col, F.coalesce(F.col("_alias_name"), F.col("_clean")))
        .drop("_clean", "_alias_raw", "_alias_name")
    )


def classify_entities(
    regions: DataFrame,
    members: DataFrame,
    region_col: str = "region",
    out_col: str = "region_type",
    member_label: str = "Union Territory",
    other_label: str = "State",
) -> DataFrame:
    """Type each region by exact membership in the member list."""
    flags = members.select(F.col("name").alias("_member")).distinct()
    return (
        regions.join(flags, regions[region_col] == flags["_member"], "left")
        .withColumn(
            out_col,
            F.when(F.col("_member").isNotNull(), F.lit(member_label)).otherwise(F.lit(other_label)),
        )
        .drop("_member")
    )


def first_line_per_region(
    lines: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    region_col: str = "region",
) -> DataFrame:
    """Keep one line per clean region: the one with the smallest line id.

    Repeated lines (a region listed again later in the sheet) would otherwise count
    twice. ``min`` of a struct led by the id picks the whole first line in one hash
    aggregate with map-side partial aggregation, so a region listed many times never
    gathers its lines in one place.
    """
    cells = layout.count_cols + layout.rank_cols
    present = [c for c in cells if c in lines.columns]
    first = F.min(F.struct(F.col(layout.id_col), *[F.col(c) for c in present])).alias("_first")
    return lines.groupBy(region_col).agg(first).select(
        region_col, *[F.col(f"_first.{c}").alias(c) for c in [layout.id_col, *present]]
    )


def parse_numbers(sheet: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Long view of every count and rank cell with its parsed value.

    One row per line and cell column: ``row_id, column_name, cell, value``.
    """
    cols = [c for c in layout.count_cols + layout.rank_cols if c in sheet.columns]
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in cols]
    )
    return (
        sheet.select(layout.id_col, F.inline(pairs))
        .withColumn("value", parse_number(F.col("cell")))
    )

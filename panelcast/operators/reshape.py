"""Wide-to-long and long-to-wide reshaping of the sheet and the panel."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_even_long
from panelcast.functions.text import parse_number
from panelcast.spec import DEFAULT_LAYOUT, YEARS, SheetLayout

_YEAR_RUN = re.compile(r"(\d{4})")


def year_of(column_name: str) -> int:
    """The period of a wide column: the first four-digit run in its name."""
    m = _YEAR_RUN.search(column_name)
    if m is None:
        raise ValueError(f"column {column_name!r} names no year")
    return int(m.group(1))


def unpivot_periods(
    lines: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    keep: tuple[str, ...] = ("row_id", "region"),
) -> DataFrame:
    """Wide to long: one row per line and year with the parsed count and rank.

    Null cells stay as rows with null values, so every line gives one row per year.
    Counts and ranks of the same year travel in one struct, so no join is needed to
    pair them. Columns are matched to years by the first four-digit run in their names.

    Cells are parsed after the rows are made, by one expression for all years. One for each
    year would generate a method that is too large for the JVM to compile.
    """
    counts = {year_of(c): c for c in layout.count_cols if c in lines.columns}
    ranks = {year_of(c): c for c in layout.rank_cols if c in lines.columns}
    rows = []
    for y in sorted(counts):
        rank = F.col(ranks[y]) if y in ranks else F.lit(None).cast("string")
        rows.append(
            F.struct(F.lit(y).cast("int").alias("year"), F.col(counts[y]).alias("accidents"), rank.alias("ranking"))
        )
    cells = lines.select(*keep, F.inline(F.array(*rows)))
    return cells.withColumns({c: parse_number(F.col(c)) for c in ("accidents", "ranking")})


def drop_missing_values(long: DataFrame) -> DataFrame:
    """Keep rows with a count; counts and ranks rounded half to even to integers.

    Zero is a real count and stays.
    """
    return long.where(F.col("accidents").isNotNull()).withColumns(
        {
            "accidents": round_even_long("accidents"),
            "ranking": round_even_long("ranking"),
        }
    )


def pivot_periods(
    panel: DataFrame,
    years: tuple[int, ...] = YEARS,
    keys: tuple[str, ...] = ("region", "region_type"),
    value: str = "accidents",
    prefix: str = "y",
) -> DataFrame:
    """Long to wide: one row per region, one summed value column per year.

    Written as conditional sums in one aggregate, so every requested year gets a column
    (null where no region has data) and no extra pass is needed to find pivot values.
    """
    aggs = [F.sum(F.when(F.col("year") == y, F.col(value))).alias(f"{prefix}{y}") for y in years]
    return panel.groupBy(*keys).agg(*aggs)


def melt_series(
    beside: DataFrame,
    label: str,
    average_label: str = "Average per region",
) -> DataFrame:
    """Stack a region's values and the all-region average as labelled series.

    ``beside`` has ``year, accidents, region_average`` (see ``entity_vs_average``).
    """
    rows = F.array(
        F.struct(F.lit(label).alias("series"), F.col("accidents").cast("double").alias("value")),
        F.struct(
            F.lit(average_label).alias("series"),
            F.col("region_average").cast("double").alias("value"),
        ),
    )
    return beside.select("year", F.inline(rows))

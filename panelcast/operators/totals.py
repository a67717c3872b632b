"""Totals per period over all regions, and reconciliation with the published totals.

Grouping by year leaves one group per period, each as large as the number of regions.
Sums, means and counts aggregate partially on every map task, so a year's group never
gathers its rows in one place. The exact median keeps a frequency map of the distinct
values of the year (not the rows); the approximate variant keeps a fixed-size sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import percent_change, round_even_long
from panelcast.functions.text import parse_number
from panelcast.operators.clean import is_total_line
from panelcast.spec import DEFAULT_LAYOUT, SheetLayout

TOTAL_COLUMNS = [
    "year",
    "total_accidents",
    "avg_region_accidents",
    "median_region_accidents",
    "reporting_regions",
    "total_yoy_change",
    "total_yoy_pct_change",
]


def _with_total_change(per_year: DataFrame) -> DataFrame:
    # One row per year: a window over the whole (tiny) aggregate is safe here.
    w = Window.orderBy("year")
    prev = F.lag("total_accidents").over(w)
    return (
        per_year.withColumn("_prev_total", prev)
        .withColumn("total_yoy_change", F.col("total_accidents") - F.col("_prev_total"))
        .withColumn("total_yoy_pct_change", percent_change("total_yoy_change", "_prev_total"))
        .drop("_prev_total")
    )


def period_totals(panel: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Sum, mean, median and region count per year, and the change of the total.

    The panel holds one row per (region, year), so counting rows counts distinct
    regions without a second distinct aggregation. With ``approx_accuracy`` the median
    is ``percentile_approx`` (rank error about 1 / accuracy of the year's rows).
    """
    if approx_accuracy is None:
        median = F.median(F.col("accidents").cast("double"))
    else:
        median = F.percentile_approx(
            F.col("accidents").cast("double"), 0.5, approx_accuracy
        ).cast("double")
    per_year = panel.groupBy("year").agg(
        F.sum("accidents").alias("total_accidents"),
        F.avg("accidents").alias("avg_region_accidents"),
        median.alias("median_region_accidents"),
        F.count(F.lit(1)).alias("reporting_regions"),
    )
    return _with_total_change(per_year).select(*TOTAL_COLUMNS)


def period_totals_sql(spark: SparkSession, fact_view: str) -> DataFrame:
    """Yearly total and two-decimal mean (half away from zero, decimal) in SQL.

    The mean is rounded once, from the integer sum and count.

    ``fact_view`` names a table or view shaped like the relational fact table.
    """
    return spark.sql(
        f"""
        SELECT accident_year,
               SUM(accidents) AS total_accidents,
               CAST(CAST((SUM(accidents) * 200 + COUNT(accidents)) DIV (2 * COUNT(accidents)) AS DECIMAL(20, 0))
                 * 0.01BD AS DECIMAL(18, 2)) AS avg_accidents_per_region
        FROM {fact_view}
        GROUP BY accident_year
        """
    )


def published_totals(sheet: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Sum of the total lines' parsed counts per year (null when no cell parses)."""
    totals = sheet.where(F.col(layout.name_col).isNotNull() & is_total_line(F.col(layout.name_col), layout))
    aggs = [
        F.sum(parse_number(F.col(layout.count_prefix + str(y)))).alias(str(y)) for y in layout.years
    ]
    row = totals.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(y).alias("year"), F.col(str(y)).alias("_v")) for y in layout.years]
    )
    return row.select(F.inline(pairs)).select(
        F.col("year").cast("int").alias("year"),
        round_even_long("_v").alias("published_total"),
    )


def control_total_check(
    sheet: DataFrame,
    totals: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Published total lines against the totals computed from region lines, per year.

    Reports the difference; it does not fail. Both sides have one row per year, so the
    join is between two tiny tables.
    """
    published = published_totals(sheet, layout)
    computed = totals.select("year", F.col("total_accidents").alias("computed_total"))
    diff = F.col("published_total") - F.col("computed_total")
    return (
        published.join(F.broadcast(computed), "year", "left")
        .withColumn("difference", diff)
        .withColumn("matches", F.col("difference") == 0)
        .select("year", "published_total", "computed_total", "difference", "matches")
    )


def region_type_totals(panel: DataFrame) -> DataFrame:
    """Yearly totals per region type with each type's two-decimal share of the year.

    Both aggregates are partial; the per-year grand total has one row per year and is
    joined back by broadcast.
    """
    per_type = panel.groupBy("year", "region_type").agg(
        F.sum("accidents").alias("total_accidents"),
        F.count(F.lit(1)).alias("regions"),
    )
    per_year = panel.groupBy("year").agg(F.sum("accidents").alias("_year_total"))
    return (
        per_type.join(F.broadcast(per_year), "year")
        .withColumn("share_pct", percent_change("total_accidents", "_year_total"))
        .select("year", "region_type", "regions", "total_accidents", "share_pct")
    )

"""Report tables over the panel and the region summary.

These are the tables behind the relational report queries and the dashboard views:
top-N lists, decliners, category shares, headline figures, snapshots and action
lists. Top-N uses ``orderBy(...).limit(n)``, which plans as a per-partition top-N
followed by a merge of n rows per partition. Global positions come from
``ordered_position`` and never from a window without partition. One-row headline
figures are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import (
    recommendation_rule,
    rule_label,
    severity_position,
    trend_direction,
)
from panelcast.functions.numeric import round_ratio
from panelcast.operators.ordering import ordered_position
from panelcast.spec import HIGH_PRIORITY, YEARS


def growth_volume_matrix(summary: DataFrame) -> DataFrame:
    """Growth against volume for the risk matrix, with the sign of growth."""
    g = F.col("pct_change_2022_2023")
    return summary.select(
        "region",
        "pct_change_2022_2023",
        "latest_accidents",
        "latest_share_pct",
        "risk_category",
        F.signum(g).cast("int").alias("growth_sign"),
    )


def entity_scorecard(panel: DataFrame, summary: DataFrame, region: str) -> DataFrame:
    """One region's card: its latest panel row and its summary attributes."""
    last = (
        panel.where(F.col("region") == region)
        .groupBy("region")
        .agg(
            F.max_by(
                F.struct("year", "accidents", "yoy_change", "yoy_pct_change"), F.col("year")
            ).alias("_last")
        )
    )
    attrs = summary.where(F.col("region") == region).select(
        "region", "risk_category", "risk_score", "latest_share_pct", "latest_ranking"
    )
    return last.join(attrs, "region").select(
        "region",
        F.col("_last.year").alias("last_year"),
        F.col("_last.accidents").alias("last_accidents"),
        F.col("_last.yoy_change").alias("last_change"),
        F.col("_last.yoy_pct_change").alias("last_pct_change"),
        "risk_category",
        "risk_score",
        "latest_share_pct",
        "latest_ranking",
    )


def attach_coordinates(summary: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Latitude and longitude by exact name; regions without a match are dropped.

    The coordinate table grows with the regions, so the join has no broadcast hint.
    """
    coords = coordinates.select(F.col("name").alias("region"), "lat", "lon")
    return summary.select("region", "latest_accidents", "risk_category").join(
        coords, "region", "inner"
    ).select("region", "lat", "lon", "latest_accidents", "risk_category")


def filter_panel(
    panel: DataFrame,
    regions: list[str] | None = None,
    years: list[int] | None = None,
    categories: list[str] | None = None,
) -> DataFrame:
    """Rows whose region, year and category are in the given lists (empty: no filter)."""
    cond = F.lit(True)
    if regions:
        cond = cond & F.col("region").isin(*regions)
    if years:
        cond = cond & F.col("year").isin(*years)
    if categories:
        cond = cond & F.col("risk_category").isin(*categories)
    return panel.where(cond)


def coverage_stats(panel: DataFrame) -> DataFrame:
    """First and last year, distinct regions and rows of the panel (one row)."""
    return panel.agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count_distinct("region").alias("regions"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_values(panel: DataFrame) -> DataFrame:
    """Selectable values with their 1-based order within kind.

    Regions sort ascending, years ascending, categories by severity, counting only
    those present. Regions can be many, so their positions use ``ordered_position``.
    """
    regions = ordered_position(
        panel.select(F.col("region").alias("value")).distinct(), [F.col("value")]
    ).select(F.lit("region").alias("kind"), "value", F.col("position").cast("int"))
    year_rows = panel.select("year").distinct()
    years = year_rows.select(
        F.lit("year").alias("kind"),
        F.col("year").cast("string").alias("value"),
        F.row_number().over(Window.orderBy("year")).cast("int").alias("position"),
    )
    cats = panel.where(F.col("risk_category").isNotNull()).select("risk_category").distinct()
    cats = cats.select(
        F.lit("category").alias("kind"),
        F.col("risk_category").alias("value"),
        F.row_number()
        .over(Window.orderBy(severity_position("risk_category"), "risk_category"))
        .cast("int")
        .alias("position"),
    )
    return regions.unionByName(years).unionByName(cats)


def format_measures(summary: DataFrame) -> DataFrame:
    """Report text: grouped integer, two-decimal percent (ties to even), export name."""
    latest = F.col("latest_accidents")
    g = F.col("pct_change_2022_2023")
    pct_text = F.expr("format_number(rint(pct_change_2022_2023 * 100) / 100 + 0.0, '0.00')")
    pct_text = F.when(pct_text == "-0.00", F.lit("0.00")).otherwise(pct_text)
    return summary.select(
        "region",
        F.when(latest.isNull(), F.lit("-"))
        .otherwise(F.format_number(latest.cast("double"), 0))
        .alias("latest_text"),
        F.when(g.isNull(), F.lit("-")).otherwise(F.concat(pct_text, F.lit("%"))).alias("growth_text"),
        F.replace(F.lower(F.col("region")), F.lit(" "), F.lit("_")).alias("file_name"),
    )


def headline_kpis(
    panel: DataFrame,
    summary: DataFrame,
    year: int,
    categories: list[str] | None = None,
) -> DataFrame:
    """Dashboard headline for a year and category filter (one row).

    The total and its change ignore the category filter; the top region and the mean
    obey it; the high-priority count ignores both filter and year.
    """
    in_filter = F.col("risk_category").isin(*categories) if categories else F.lit(True)
    this = F.col("year") == year
    figures = panel.where(F.col("year").isin(year, year - 1)).agg(
        F.sum(F.when(this, F.col("accidents"))).alias("_total"),
        F.sum(F.when(F.col("year") == year - 1, F.col("accidents"))).alias("_prev"),
        F.min(
            F.when(this & in_filter, F.struct((-F.col("accidents")).alias("na"), F.col("region").alias("r")))
        ).alias("_top"),
        F.avg(F.when(this & in_filter, F.col("accidents"))).alias("avg_per_region"),
    )
    high = summary.agg(
        F.count_distinct(F.when(F.col("risk_category").isin(*HIGH_PRIORITY), F.col("region"))).alias(
            "high_priority_regions"
        )
    )
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    prev = F.col("_prev")
    change = F.when(prev.isNull(), F.lit(0)).otherwise(total - prev).cast("long")
    pct = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(change / prev * 100.0)
    return figures.crossJoin(high).select(
        total.alias("year_total"),
        change.alias("yoy_change"),
        pct.alias("yoy_pct_change"),
        F.col("_top.r").alias("top_region"),
        (-F.col("_top.na")).cast("long").alias("top_accidents"),
        "high_priority_regions",
        "avg_per_region",
    )


def period_snapshot(panel: DataFrame, summary: DataFrame, year: int) -> DataFrame:
    """One year's rows joined to the regions' latest summary attributes."""
    rows = panel.where(F.col("year") == year).select(
        "region", "region_type", "accidents", F.col("trend_direction").alias("year_trend")
    )
    attrs = summary.select(
        "region",
        "region_type",
        "latest_accidents",
        "change_2022_2023",
        "pct_change_2022_2023",
        "latest_share_pct",
        "risk_score",
        "risk_category",
        F.col("trend_direction").alias("summary_trend"),
        "latest_ranking",
    )
    return rows.join(attrs, ["region", "region_type"], "left")


def top_by_growth(summary: DataFrame, n: int = 12) -> DataFrame:
    """Regions with the highest latest percent growth; unknown growth sorts last."""
    return (
        summary.orderBy(F.col("pct_change_2022_2023").desc_nulls_last(), F.col("region").asc())
        .limit(n)
        .select("region", "pct_change_2022_2023", "latest_accidents", "risk_category")
    )


def as_fact_rows(panel: DataFrame) -> DataFrame:
    """Panel rows under the relational table's names."""
    return panel.withColumnsRenamed({"region": "state_name", "year": "accident_year"})


def top_by_volume(panel: DataFrame, year: int = YEARS[-1], n: int = 10) -> DataFrame:
    """The n regions with most accidents in a year (ties by name)."""
    return (
        as_fact_rows(panel)
        .where(F.col("accident_year") == year)
        .orderBy(F.col("accidents").desc(), F.col("state_name").asc())
        .limit(n)
        .select(
            "state_name",
            "region_type",
            "accidents",
            "ranking",
            "national_share_pct",
            "risk_category",
            "risk_score",
        )
    )


def top_by_change(panel: DataFrame, year: int = YEARS[-1], n: int = 10) -> DataFrame:
    """The n regions whose accidents rose most into a year, with the previous value."""
    return (
        as_fact_rows(panel)
        .where(F.col("accident_year") == year)
        .orderBy(F.col("yoy_change").desc_nulls_last(), F.col("state_name").asc())
        .limit(n)
        .select(
            "state_name",
            F.col("accidents").alias("accidents_2023"),
            F.col("prev_year_accidents").alias("accidents_2022"),
            "yoy_change",
            "yoy_pct_change",
            "risk_category",
        )
    )


def decliners(panel: DataFrame, year: int = YEARS[-1]) -> DataFrame:
    """All regions whose accidents fell in a year, largest fall first, with position."""
    rows = (
        as_fact_rows(panel)
        .where((F.col("accident_year") == year) & (F.col("yoy_change") < 0))
        .select(
            "state_name",
            F.col("accidents").alias("accidents_2023"),
            F.col("prev_year_accidents").alias("accidents_2022"),
            "yoy_change",
            "yoy_pct_change",
        )
    )
    ranked = ordered_position(rows, [F.col("yoy_change").asc(), F.col("state_name").asc()])
    return ranked.select(
        "position", "state_name", "accidents_2023", "accidents_2022", "yoy_change", "yoy_pct_change"
    )


def entity_history(panel: DataFrame, region: str) -> DataFrame:
    """One region's yearly profile (exact name match)."""
    return (
        as_fact_rows(panel)
        .where(F.col("state_name") == region)
        .select(
            "state_name",
            "accident_year",
            "accidents",
            "yoy_change",
            "yoy_pct_change",
            "rolling_2yr_avg",
            "rolling_3yr_avg",
            "ranking",
        )
    )


def category_contribution(panel: DataFrame, year: int = YEARS[-1]) -> DataFrame:
    """Each risk category's share of a year's accidents, decimal, half away from zero.

    The grand total is a window over the per-category aggregate, which has at most
    five rows.
    """
    per_cat = (
        panel.where(F.col("year") == year)
        .groupBy("risk_category")
        .agg(F.count(F.lit(1)).alias("regions"), F.sum("accidents").alias("total_accidents"))
    )
    grand = F.sum("total_accidents").over(Window.partitionBy())
    pct = round_ratio(F.col("total_accidents") * 100, grand)
    return per_cat.select("risk_category", "regions", "total_accidents", pct.alias("contribution_pct"))


def category_distribution(summary: DataFrame) -> DataFrame:
    """Regions per risk category and their percent of all regions (unrounded)."""
    per_cat = summary.groupBy("risk_category").agg(F.count_distinct("region").alias("regions"))
    all_regions = summary.agg(F.count_distinct("region").alias("_all"))
    return per_cat.crossJoin(F.broadcast(all_regions)).select(
        "risk_category", "regions", (F.col("regions") * 100.0 / F.col("_all")).alias("pct")
    )


def contribution_hierarchy(summary: DataFrame) -> DataFrame:
    """Latest accidents by category and region, with subtotals and a grand total.

    ``rollup`` computes the three levels in one aggregate; ``grouping_id`` tells the
    levels apart (region rows 2, category rows 1, the grand total 0).
    """
    rolled = summary.rollup("risk_category", "region").agg(
        F.sum("latest_accidents").alias("value"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "risk_category", "region", "value")


def priority_table(summary: DataFrame, n: int | None = None) -> DataFrame:
    """All regions by risk priority: score, then latest volume, both descending."""
    order = [
        F.col("risk_score").desc_nulls_last(),
        F.col("latest_accidents").desc_nulls_last(),
        F.col("region").asc(),
    ]
    cols = [
        "region",
        "latest_accidents",
        "change_2022_2023",
        "pct_change_2022_2023",
        "latest_share_pct",
        "risk_score",
        "risk_category",
    ]
    if n is not None:
        top = summary.orderBy(*order).limit(n).select(*cols)
        return top.withColumn("priority_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranked = ordered_position(summary.select(*cols), order, name="priority_rank")
    return ranked.select("priority_rank", *cols)


def priority_kpis(summary: DataFrame) -> DataFrame:
    """Top-scoring region and score, and counts of increasing and shrinking regions."""
    return summary.agg(
        F.min(
            F.when(
                F.col("risk_score").isNotNull(),
                F.struct((-F.col("risk_score")).alias("s"), F.col("region").alias("r")),
            )
        ).alias("_top"),
        F.count_distinct(F.when(F.col("trend_direction") == "Increasing", F.col("region"))).alias(
            "increasing_regions"
        ),
        F.count_distinct(F.when(F.col("pct_change_2022_2023") < 0, F.col("region"))).alias(
            "negative_growth_regions"
        ),
    ).select(
        F.col("_top.r").alias("top_region"),
        (-F.col("_top.s")).alias("top_score"),
        "increasing_regions",
        "negative_growth_regions",
    )


def recommendation(summary: DataFrame) -> DataFrame:
    """First matching action rule per region, with its label and a message."""
    from_zero = (F.col("y2022") == 0) & (F.col("y2023") > 0)
    rule = recommendation_rule("risk_category", "trend_direction", "pct_change_2022_2023", from_zero)
    return summary.select("region", rule.alias("rule")).select(
        "region",
        "rule",
        rule_label("rule").alias("label"),
        F.concat(F.col("region"), F.lit(": "), rule_label("rule")).alias("message"),
    )


def action_playbook(summary: DataFrame, playbook: DataFrame) -> DataFrame:
    """Standing actions of each region's category; categories without any get one empty row."""
    acts = playbook.select("risk_category", "step", "action").distinct()
    return summary.select("region", "risk_category").join(acts, "risk_category", "left").select(
        "region", "risk_category", "step", "action"
    )


def top_n_per_period(panel: DataFrame, n: int = 3) -> DataFrame:
    """Per year, the rows holding the n highest dense ranks by accidents.

    The rank filter is planned as a group limit before the shuffle, so each map task
    sends only its own leading ranks per year.
    """
    w = Window.partitionBy("year").orderBy(F.col("accidents").desc())
    ranked = panel.select("year", "region", "accidents").withColumn("_r", F.dense_rank().over(w))
    return ranked.where(F.col("_r") <= n).select(
        F.col("year").alias("accident_year"),
        F.col("_r").cast("int").alias("accident_rank"),
        F.col("region").alias("state_name"),
        "accidents",
    )


def entity_vs_average(panel: DataFrame, region: str) -> DataFrame:
    """A region's yearly values beside the mean over all regions reporting that year."""
    avg = panel.groupBy("year").agg(F.avg("accidents").alias("region_average"))
    mine = panel.where(F.col("region") == region).select("year", "accidents")
    return mine.join(F.broadcast(avg), "year", "left").select("year", "accidents", "region_average")


def trend_labels(changes: DataFrame, summary: DataFrame) -> DataFrame:
    """Each row's trend from its change, beside its region's summary trend."""
    s = summary.select("region", F.col("trend_direction").alias("summary_trend"))
    return changes.select("region", "year", trend_direction("yoy_change").alias("trend_direction")).join(
        s, "region", "left"
    )

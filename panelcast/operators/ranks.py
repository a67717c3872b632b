"""Published ranks compared with ranks recomputed from the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_even_long
from panelcast.operators.reshape import unpivot_periods


def rank_check(lines: DataFrame) -> DataFrame:
    """Lines whose published rank disagrees with their count's rank in the same sheet.

    ``lines`` are region lines with ``row_id, jurisdiction, region`` and the yearly cells.
    A sheet is a jurisdiction; a region listed twice in it counts by its first line. Ties
    share the lowest rank and the next numbers are skipped. Lines without a published rank
    are ranked but not reported; one with a rank and no count is reported.

    Ranks accumulate over the distinct counts of a sheet and year, which partial aggregates
    leave of its lines, so a sheet with very many lines isn't sorted in one task.
    """
    cells = [c for c in lines.columns if c.startswith(("accidents_", "ranking_"))]
    first = F.min(F.struct("row_id", *cells)).alias("line")
    counted = lines.groupBy("jurisdiction", "region").agg(first).select("jurisdiction", "region", "line.*")
    rows = unpivot_periods(counted, keep=("row_id", "jurisdiction", "region")).withColumnRenamed("ranking", "published_ranking")
    rows = rows.withColumn("accidents", round_even_long("accidents"))
    sheet = ["jurisdiction", "year"]
    higher = Window.partitionBy(*sheet).orderBy(F.desc("accidents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        rows.where("accidents is not null")
        .groupBy(*sheet, "accidents")
        .agg(F.count("*").alias("n"))
        .select(*sheet, "accidents", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("computed_ranking"))
    )
    differs = ~F.col("published_ranking").eqNullSafe(F.col("computed_ranking").cast("double"))
    return (
        rows.where("published_ranking is not null")
        .join(ranks, [*sheet, "accidents"], "left")
        .where(differs)
        .select("row_id", "jurisdiction", "region", "year", "accidents", "published_ranking", "computed_ranking")
    )

"""Global 1-based positions in a total sort order, without one-partition windows.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to a single
task. Here the rows are range-partitioned on the sort keys instead, each partition is
sorted, and each row takes its index within its partition plus the number of rows in
all earlier partitions. Only the per-partition counts (one row per partition) are
combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def ordered_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row when sorted by ``order``.

    ``order`` should be a total order (end it with a unique key) so that positions are
    deterministic. The explicit partition count keeps adaptive execution from changing
    the partitioning between the counting and the numbering branch.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _SHIFT),
            "_local": F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _SHIFT), _SHIFT),
        }
    )
    # Range bounds come from a sample taken each time the exchange is planned; both
    # branches below must see the same partitioning, so the tagged rows are written
    # once to the checkpoint folder and read by both.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_pid", "_local", "_off")
    )

"""Ingest sheet files as they arrive into the region-year panel and yearly totals.

Each micro-batch of new sheet lines is cleaned (non-region lines dropped, names
normalised) and appended to a line table partitioned by batch id. The write of batch
``b`` overwrites only partition ``b``, so a batch replayed after a restart from the
checkpoint replaces its own earlier output instead of adding a second copy: the line
table holds every line exactly once, whatever the file order or batching.

A region's panel rows depend on its first line in the whole sheet (the smallest line
id) and on all of its years, which may arrive in any file. The panel is therefore derived
from the line table once at the end and stored as a complete version.

The yearly totals need no line table. A table of first lines grows by those that each batch
changes, and a batch adds to the totals what its regions change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import classify_entities, first_line_per_region
from panelcast.operators.reshape import drop_missing_values, unpivot_periods
from panelcast.operators.series import period_change
from panelcast.plans.prepare import clean_lines
from panelcast.sources import store as st
from panelcast.sources.tables import SHEET_SCHEMA
from panelcast.spec import DEFAULT_LAYOUT

STREAM_PANEL_COLUMNS = [
    "region",
    "region_type",
    "year",
    "accidents",
    "ranking",
    "prev_year_accidents",
    "yoy_change",
    "yoy_pct_change",
]

FIRST_LINES = ", ".join(["region string", f"{DEFAULT_LAYOUT.id_col} long", *[f"{c} string" for c in DEFAULT_LAYOUT.count_cols]])
YEAR_CHANGES = "year int, accidents long, regions long"


def sheet_files(folder: str) -> str:
    """Glob of the sheet files of a folder: accident_sheet.parquet and any shards."""
    return f"{folder.rstrip('/')}/accident_sheet*.parquet"


def panel_from_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Panel rows with series measures from cleaned lines of the whole sheet."""
    first = classify_entities(first_line_per_region(lines, DEFAULT_LAYOUT), members)
    rows = drop_missing_values(unpivot_periods(first, DEFAULT_LAYOUT, keep=("region", "region_type")))
    return period_change(rows).select(*STREAM_PANEL_COLUMNS)


def sheet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the sheet files as a stream."""
    reader = spark.readStream.schema(SHEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_lines(
    spark: SparkSession,
    source: str,
    store: str,
    aliases: DataFrame,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the stream until every available file is ingested; return the line table path.

    The checkpoint under ``store`` records which files each batch took, so a restart
    resumes after the last committed batch.
    """
    lines_path = f"{store}/lines"
    stream = sheet_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_lines(batch, aliases).drop("sl_no", "jurisdiction")
        cleaned.write.mode("overwrite").parquet(f"{lines_path}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lines_path


def read_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    if not st.path_exists(spark, lines_path):
        schema = "region string, row_id bigint"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(lines_path)


def sheet_ingest_stream(
    spark: SparkSession,
    source: str,
    store: str,
    aliases: DataFrame,
    members: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the sheet files into the line table, then store and return the panel."""
    lines_path = ingest_lines(spark, source, store, aliases, max_files_per_trigger)
    panel = panel_from_lines(read_lines(spark, lines_path), members)
    st.write_version(spark, f"{store}/panel", {"panel": panel})
    return st.read_version(spark, f"{store}/panel", ["panel"])["panel"]


def first_line_changes(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """The regions whose first line changes when cleaned ``lines`` arrive.

    ``earlier`` has the changes of all batches before. A region's new line comes with the one
    it replaces (``before``, null for a new region). Lines are ordered as in
    ``first_line_per_region``, so repeated lines change nothing.
    """
    cells = [DEFAULT_LAYOUT.id_col, *DEFAULT_LAYOUT.count_cols]
    first, known = (first_line_per_region(df.select("region", *cells)) for df in (lines, earlier))
    known = known.select("region", F.struct(*cells).alias("before"))
    is_first = F.col("before").isNull() | (F.struct(*cells) < F.col("before"))
    return first.join(known, "region", "left").where(is_first)


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Yearly totals over all batches so far; years without a region are left out."""
    path = f"{store}/year-changes"
    if st.path_exists(spark, path):
        changes = spark.read.schema(YEAR_CHANGES).parquet(path)
    else:
        changes = spark.createDataFrame([], YEAR_CHANGES)
    totals = changes.groupBy("year").agg(
        F.sum("accidents").alias("total_accidents"), F.sum("regions").alias("reporting_regions")
    )
    mean = F.col("total_accidents") / F.col("reporting_regions")
    return totals.where("reporting_regions > 0").withColumn("avg_region_accidents", mean)


def period_totals_stream(
    spark: SparkSession,
    source: str,
    store: str,
    aliases: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the sheet files and return the yearly totals over all files so far.

    Each batch stores only its differences, one row per year, in a folder of its own. A
    batch repeated after a restart reads the same earlier batches and replaces its differences.
    """

    path = f"{store}/first-lines"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id == 0:
            earlier = session.createDataFrame([], FIRST_LINES)
        elif st.path_exists(session, path):
            earlier = session.read.schema(f"{FIRST_LINES}, batch_id long").parquet(path).where(F.col("batch_id") < batch_id)
        else:
            raise ValueError(f"{store} has no first lines of earlier files; start with a new store")
        own = f"{path}/batch_id={batch_id}"
        first_line_changes(clean_lines(batch, aliases), earlier).write.mode("overwrite").parquet(own)
        changed, cells = session.read.parquet(own), DEFAULT_LAYOUT.count_cols
        replaced = changed.where("before is not null").select(F.lit(-1).alias("sign"), *[f"before.{c}" for c in cells])
        lines = changed.select(F.lit(1).alias("sign"), *cells).unionByName(replaced)
        counts = drop_missing_values(unpivot_periods(lines, DEFAULT_LAYOUT, keep=("sign",)))
        per_year = counts.groupBy("year").agg(
            F.sum(F.col("sign") * F.col("accidents")).alias("accidents"), F.sum("sign").alias("regions")
        )
        per_year.coalesce(1).write.mode("overwrite").parquet(f"{store}/year-changes/batch_id={batch_id}")

    query = (
        sheet_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{store}/_totals_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_totals(spark, store)

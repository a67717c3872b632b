"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet into the shared checkpoint folder and read back.

    Later steps read files instead of repeating the plan, a lost executor costs no more
    than its running tasks, and the planner knows the table's measured size.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

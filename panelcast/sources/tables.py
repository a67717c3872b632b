"""Typed readers for the sheet and its lookup tables.

Every table is read with an explicit schema, so a reader never scans data to infer
types and a column of the wrong type fails at the scan instead of deep in a job.
Parquet scans keep projection and filter push-down: jobs select only the columns they
use and Catalyst prunes the rest at the reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.spec import DEFAULT_LAYOUT, SheetLayout


def sheet_schema(layout: SheetLayout = DEFAULT_LAYOUT) -> T.StructType:
    """The raw sheet: a bigint line id and every published cell as text."""
    fields = [
        T.StructField(layout.id_col, T.LongType(), False),
        T.StructField("sl_no", T.StringType()),
        T.StructField("jurisdiction", T.StringType()),
        T.StructField(layout.name_col, T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in layout.count_cols]
    last, prev = layout.years[-1], layout.years[-2]
    fields += [
        T.StructField(f"change_{prev}_{last}", T.StringType()),
        T.StructField(f"pct_change_{prev}_{last}", T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in layout.rank_cols]
    return T.StructType(fields)


SHEET_SCHEMA = sheet_schema()

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "region_aliases": T.StructType(
        [T.StructField("raw_name", T.StringType()), T.StructField("name", T.StringType())]
    ),
    "territory_members": T.StructType([T.StructField("name", T.StringType())]),
    "region_coordinates": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ]
    ),
    "scenarios": T.StructType(
        [
            T.StructField("scenario_id", T.LongType()),
            T.StructField("growth_pct", T.DoubleType()),
            T.StructField("safety_pct", T.DoubleType()),
            T.StructField("buffer_pct", T.DoubleType()),
        ]
    ),
    "action_playbook": T.StructType(
        [
            T.StructField("risk_category", T.StringType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("action", T.StringType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``.

    Lookups have a declared schema. The sheet keeps the columns it was delivered with;
    those the jobs know must have their declared types.
    """
    if name == "accident_sheet":
        sheet = spark.read.parquet(table_path(folder, name))
        check_types(sheet.schema)
        return sheet
    schema = LOOKUP_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def check_types(found: T.StructType, expected: T.StructType = SHEET_SCHEMA) -> None:
    """Raises if a column of the sheet has another type than the jobs rely on."""
    types = {f.name: f.dataType for f in found}
    wrong = [f.name for f in expected if f.name in types and types[f.name] != f.dataType]
    if wrong:
        raise TypeError(f"unexpected type of column(s): {', '.join(wrong)}")


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The raw wide sheet, every cell as published."""
    return read_table(spark, folder, "accident_sheet")


@dataclass(frozen=True)
class Lookups:
    """Caller-supplied lookup tables: name aliases and territory members."""

    aliases: DataFrame
    members: DataFrame


def read_lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups(
        aliases=read_table(spark, folder, "region_aliases"),
        members=read_table(spark, folder, "territory_members"),
    )

"""Stored tables: versioned writes that never expose a half-written table.

A store is a folder. Each complete write goes to a fresh version folder; only after
all of its tables are written does a new small pointer name that version. Readers
follow the newest complete pointer, so a job stopped midway leaves the previous
complete version (or nothing) readable, never a partial one, and nothing written
earlier is ever deleted or rewritten.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root

POINTER = "version string, rows map<string,long>"


def default_store(spark: SparkSession, name: str) -> str:
    """A named store below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast-store/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists and its writer committed (``_SUCCESS``)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def current_version(spark: SparkSession, store: str) -> str | None:
    """The version named by the newest complete pointer, or None."""
    pointer = _pointer(spark, store)
    return pointer["version"] if pointer else None


def _pointer(spark: SparkSession, store: str) -> Row | None:
    """The newest complete pointer: a version and the number of rows of its tables."""
    fs, p = _fs(spark, f"{store}/pointers")
    if not fs.exists(p):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()), reverse=True
    )
    for name in names:
        path = f"{store}/pointers/{name}"
        if not is_complete(spark, path):
            continue
        try:
            row = spark.read.schema(POINTER).json(path).first()
        except AnalysisException:
            continue
        if row is not None:
            return row
    return None


def write_version(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> str:
    """Write all tables into a new version folder, then add a pointer naming it."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    rows = {}
    for name, df in tables.items():
        df.write.parquet(f"{store}/{version}/{name}")
        rows[name] = spark.read.parquet(f"{store}/{version}/{name}").count()
    pointer = spark.createDataFrame([(version, rows)], POINTER)
    # Pointers are never rewritten: each complete version adds a new one whose name
    # sorts after all earlier ones, and readers take the newest complete pointer.
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    pointer.coalesce(1).write.mode("errorifexists").json(f"{store}/pointers/{name}")
    return version


def _intact(df: DataFrame, rows: int | None) -> bool:
    """Whether every row of a table can be read and none of those written is missing."""
    try:
        found = df.agg(F.count("*"), F.max(F.xxhash64(*df.columns))).first()[0]
    except (PySparkException, Py4JJavaError):
        return False
    return found == rows


def read_version(
    spark: SparkSession, store: str, names: list[str], verify: bool = False
) -> dict[str, DataFrame] | None:
    """The tables of the current version, or None when any is missing or unreadable.

    ``verify`` reads all rows once and compares their number with what was written.
    """
    pointer = _pointer(spark, store)
    if pointer is None:
        return None
    version, rows = pointer["version"], pointer["rows"] or {}
    out = {}
    for name in names:
        path = f"{store}/{version}/{name}"
        if not is_complete(spark, path):
            return None
        try:
            df = spark.read.parquet(path)
            df.schema  # forces the footer read
        except (PySparkException, Py4JJavaError):
            return None
        if verify and not _intact(df, rows.get(name)):
            return None
        out[name] = df
    return out


def write_record(spark: SparkSession, path: str, record: dict, schema: str) -> None:
    """Write one JSON record (overwriting)."""
    spark.createDataFrame([record], schema).coalesce(1).write.mode("overwrite").json(path)


def read_record(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def dumps(obj) -> str:
    return json.dumps(obj, sort_keys=True)

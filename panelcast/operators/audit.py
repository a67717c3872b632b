"""Reports on delivered tables before they are cleaned.

Cleaning is lenient: it drops what it can't read and keeps the first of several lines. These
reports show what would get lost that way, so that the publisher can be asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import MISSING_TOKENS, WS_CLASS, parse_number, strip_ws
from panelcast.operators.clean import first_line_per_region
from panelcast.spec import DEFAULT_LAYOUT, SheetLayout

#: Cell texts, trimmed and lower-cased, by which a publisher says that there is no value.
SAID_MISSING = (*MISSING_TOKENS, "#n/a")


def _count(cell: Column) -> Column:
    """A count as cleaning would store it."""
    return F.rint(parse_number(cell)).cast("long")


def sheet_audit(lines: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per finding: the line's id, rule, column_name, cell and expected count.

    ``lines`` are region lines with their clean name in ``region``. The rules:

    - ``unreadable``: a count or rank that is neither a number nor says that there is none;
    - ``negative``: a count below zero;
    - ``change_wrong``: the published change isn't that of the line's last two counts;
    - ``repeat_differs``: the region stands in an earlier line with another count.
    """
    last, before = layout.years[-1], layout.years[-2]
    change = f"change_{before}_{last}"
    counts = dict(zip(layout.years, layout.count_cols))
    first = first_line_per_region(lines, layout)
    earlier = F.struct(F.col(layout.id_col).alias("line"), *[_count(F.col(c)).alias(c) for c in layout.count_cols])
    known = lines.join(first.select("region", earlier.alias("_first")), "region")

    def finding(rule: str, name: str, broken: Column, expected: Column | None = None) -> Column:
        expected = F.lit(None) if expected is None else expected
        columns = [F.lit(rule).alias("rule"), F.lit(name).alias("column_name"), F.col(name).alias("cell")]
        return F.when(broken, F.struct(*columns, expected.cast("long").alias("expected")))

    def unreadable(name: str) -> Column:
        return parse_number(F.col(name)).isNull() & ~F.lower(strip_ws(F.col(name))).isin(*SAID_MISSING)

    findings = [finding("unreadable", c, unreadable(c)) for c in (*layout.count_cols, *layout.rank_cols) if c in lines.columns]
    for name in layout.count_cols:
        count, first_count = _count(F.col(name)), F.col(f"_first.{name}")
        repeated = F.col("_first.line") < F.col(layout.id_col)
        findings.append(finding("negative", name, count < 0))
        findings.append(finding("repeat_differs", name, repeated & ~count.eqNullSafe(first_count), first_count))
    if change in lines.columns:
        difference = _count(F.col(counts[last])) - _count(F.col(counts[before]))
        findings.append(finding("change_wrong", change, parse_number(F.col(change)) != difference, difference))
    found = F.filter(F.array(*findings), lambda f: f.isNotNull())
    return known.select(F.col(layout.id_col), F.inline(found))


def alike(name: Column) -> Column:
    """A name without the differences that typing brings: case, white space and ``&``."""
    spelled = F.replace(F.lower(name), F.lit("&"), F.lit(" and "))
    return F.trim(F.regexp_replace(spelled, f"{WS_CLASS}+", " "))


def lookup_gaps(regions: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup entries that match no region, each with the regions it probably means.

    ``regions`` has ``region``; every lookup has ``name``. One row per lookup, name and
    likely_region, which is null where no region is alike. Entries without a name have no rows.
    """
    regions = regions.select("region").distinct()
    entries = [table.select(F.lit(key).alias("lookup"), "name") for key, table in lookups.items()]
    every = entries[0]
    for more in entries[1:]:
        every = every.unionByName(more)
    every = every.where(F.col("name").isNotNull()).distinct()
    unmatched = every.join(regions, every["name"] == regions["region"], "left_anti")
    likely = regions.select(alike(F.col("region")).alias("key"), F.col("region").alias("likely_region"))
    return unmatched.withColumn("key", alike(F.col("name"))).join(likely, "key", "left").select("lookup", "name", "likely_region")

"""Plan checks: no Python UDFs, and single-partition exchanges only over aggregates."""

import contextlib
import io
import re

import pytest

from panelcast.plans import jobs
from panelcast.plans.prepare import build_panel_from

QUERIES = ["panel", "entity_summary", "decliners", "priority_table", "top_n_per_period", "scenario_forecast"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _frame(spark, folder, name):
    """A job's DataFrame; ``panel`` is what ``prepare_panel`` computes before it stores it."""
    return build_panel_from(spark, folder).panel if name == "panel" else getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, small_dir, name):
    text = _plan(_frame(spark, small_dir, name))
    assert "EvalPython" not in text
    tree, _, details = text.partition("\n\n\n")
    single = set(re.findall(r"\((\d+)\) Exchange\n(?:Input[^\n]*\n)?Arguments: SinglePartition", details))
    lines = tree.splitlines()
    for i, line in enumerate(lines):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and m.group(1) in single:
            below = lines[i + 1]
            assert "Aggregate" in below, f"single-partition exchange over {below.strip()}"
    if name in ("decliners", "priority_table"):
        # Global positions: the only single-partition exchange carries per-partition counts.
        assert single


def test_sheet_scan_prunes_and_pushes(spark, small_dir):
    text = _plan(_frame(spark, small_dir, "panel"))
    assert "PushedFilters: [IsNotNull(region_name)]" in text
    schemas = re.findall(r"ReadSchema: struct<row_id[^>]*>", text)
    assert schemas and all("jurisdiction" not in s and "sl_no" not in s for s in schemas)


@pytest.mark.parametrize("name", ["top_by_volume", "make_features"])
def test_reports_read_rows_that_are_cleaned_once(spark, small_dir, name):
    text = _plan(getattr(jobs, name)(spark, small_dir))
    assert "panel-rows" in text and "accident_sheet" not in text

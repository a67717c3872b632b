"""Labels derived from measures: trend, risk band, severity order and action rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_WEIGHTS, HIGH_PRIORITY, SEVERITY_ORDER, RiskWeights

# Text of each recommendation rule, by rule number.
RULE_LABELS = {
    1: "immediate priority",
    2: "keep close watch",
    3: "investigate increase",
    4: "routine monitoring",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trend_direction(change: Column | str) -> Column:
    """Increasing above zero, Decreasing below zero, Stable at zero or when unknown."""
    x = _col(change)
    return (
        F.when(x > 0, F.lit("Increasing"))
        .when(x < 0, F.lit("Decreasing"))
        .otherwise(F.lit("Stable"))
    )


def risk_category(score: Column | str, weights: RiskWeights = DEFAULT_WEIGHTS) -> Column:
    """Band a rounded score; a null score is Unknown (tested first, so NaN never bands)."""
    s = _col(score)
    expr = F.when(s.isNull() | F.isnan(s), F.lit("Unknown"))
    for label, low in weights.bands:
        expr = expr.when(s >= low, F.lit(label))
    return expr.otherwise(F.lit("Low"))


def severity_position(category: Column | str) -> Column:
    """1-based position of a category in severity order (0 when not a category)."""
    order = F.array(*[F.lit(c) for c in SEVERITY_ORDER])
    return F.array_position(order, _col(category)).cast("int")


def recommendation_rule(
    category: Column | str,
    trend: Column | str,
    growth_pct: Column | str,
    growth_from_zero: Column | str,
    growth_threshold: float = 10.0,
) -> Column:
    """First matching action rule.

    1: high-priority and increasing; 2: high-priority and decreasing; 3: growth above the
    threshold, or growth from a zero base; 4: everything else. Null growth never
    matches rule 3.
    """
    high = _col(category).isin(*HIGH_PRIORITY)
    g = _col(growth_pct)
    return (
        F.when(high & (_col(trend) == "Increasing"), F.lit(1))
        .when(high & (_col(trend) == "Decreasing"), F.lit(2))
        .when((g > growth_threshold) | F.coalesce(_col(growth_from_zero), F.lit(False)), F.lit(3))
        .otherwise(F.lit(4))
    )


def rule_label(rule: Column | str) -> Column:
    """Text of a recommendation rule number."""
    r = _col(rule)
    expr = None
    for k, text in RULE_LABELS.items():
        expr = F.when(r == k, F.lit(text)) if expr is None else expr.when(r == k, F.lit(text))
    return expr

"""Column expressions shared by the jobs; all run inside the JVM."""

from panelcast.functions.labels import (
    recommendation_rule,
    risk_category,
    severity_position,
    trend_direction,
)
from panelcast.functions.numeric import (
    percent_change,
    r2,
    round_even,
    round_even_long,
)
from panelcast.functions.text import clean_region_name, parse_number, strip_ws

__all__ = [
    "clean_region_name",
    "parse_number",
    "percent_change",
    "r2",
    "recommendation_rule",
    "risk_category",
    "round_even",
    "round_even_long",
    "severity_position",
    "strip_ws",
    "trend_direction",
]

"""Names, periods and parameters shared by the jobs.

Defaults describe the published road-accident sheet: yearly counts per region for
2019 to 2023. Every job takes these as parameters, so another span or sheet only needs
a different spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five published years of the sheet.
YEARS: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)

# Risk categories in severity order; "Unknown" is given to regions without a score.
SEVERITY_ORDER: tuple[str, ...] = ("Very High", "High", "Moderate", "Low", "Unknown")
HIGH_PRIORITY: tuple[str, ...] = ("Very High", "High")

# Label of the sheet's total lines, compared trimmed and lower-cased.
TOTAL_LABEL = "all regions"


@dataclass(frozen=True)
class SheetLayout:
    """Column layout of the raw wide sheet."""

    name_col: str = "region_name"
    id_col: str = "row_id"
    years: tuple[int, ...] = YEARS
    count_prefix: str = "accidents_"
    rank_prefix: str = "ranking_"
    total_label: str = TOTAL_LABEL

    @property
    def count_cols(self) -> list[str]:
        return [f"{self.count_prefix}{y}" for y in self.years]

    @property
    def rank_cols(self) -> list[str]:
        return [f"{self.rank_prefix}{y}" for y in self.years]

    @property
    def first_year(self) -> int:
        return self.years[0]

    @property
    def last_year(self) -> int:
        return self.years[-1]


@dataclass(frozen=True)
class RiskWeights:
    """Weights and limits of the 0-100 risk score and its bands."""

    volume: float = 60.0
    growth: float = 25.0
    share: float = 15.0
    growth_limit: float = 50.0
    # Lower bounds of the bands, highest first: Very High, High, Moderate; below is Low.
    bands: tuple[tuple[str, float], ...] = field(
        default=(("Very High", 75.0), ("High", 55.0), ("Moderate", 35.0))
    )


DEFAULT_LAYOUT = SheetLayout()
DEFAULT_WEIGHTS = RiskWeights()

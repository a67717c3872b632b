"""panelcast: Spark jobs for cleaning, analysing and forecasting yearly panel data.

A panel holds one count per entity (a region) per period (a year). The package turns a
raw published sheet into that panel, derives changes, moving means, shares, rankings
and a risk score, compares regression models on a time-based holdout, and produces
recursive multi-year forecasts with bands and what-if scenarios. Every job is a
DataFrame-to-DataFrame function that processes all regions at once on Spark.
"""

__all__ = ["spec"]

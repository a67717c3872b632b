"""DataFrame operators: cleaning, reshaping, series, summaries, totals, reports, forecasts."""

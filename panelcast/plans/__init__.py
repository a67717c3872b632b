"""End-to-end jobs: cleaning into the panel, training and forecasting, and query entry points."""

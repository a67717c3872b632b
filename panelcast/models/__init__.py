"""Model table, encodings, regressors and their evaluation, all as Spark jobs."""

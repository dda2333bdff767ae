"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

They demonstrate every job and analysis end to end with typical parameters. All output is written to a new
path in the scratch directory, so the input tables are never modified.
"""

from datetime import date, datetime

from tickertone.operators.search import SearchPeriod

SEARCH_PERIOD = SearchPeriod(end=date(2025, 3, 31), days=30, step_days=5)
TRAINING_CUTOFF = datetime(2025, 3, 15)
FORECAST_CUTOFF = date(2025, 3, 10)

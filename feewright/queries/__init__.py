"""Predefined queries. Each takes a SparkSession and a data folder (see `sources.tables`) and returns a DataFrame.

A query that wraps a job runs it with a new output path in the shared folder, then reads back and returns the
result. To persist a job's output, call the job in `plans` or `streaming` with your own output folder.

Queries that can be expressed in plain SQL have a DuckDB reference query defined next to them, and the tests
check that both return the same results.
"""

import datetime as dt

# Default date of the payment run that the queries report on.
RUN_DATE = dt.date(2023, 5, 2)

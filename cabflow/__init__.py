"""cabflow: route analytics over taxi trip records, built on Spark DataFrames.

The library loads and cleans trip records, restricts them to a configurable
geographic grid and ranks the most frequent routes (exact coordinate pairs or
grid-cell pairs) within a trailing time window.  It runs as a batch job over
history, as a backfill over every sliding window, or continuously with
Structured Streaming, and writes its result as a table or a delimited report.

Every operator is a function from DataFrame to DataFrame built only from
Spark's own expressions, so Catalyst plans it and whole-stage code generation
runs it.
"""

from cabflow.config import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]

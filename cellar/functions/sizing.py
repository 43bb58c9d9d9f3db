"""Size checks for data that is broadcast or brought to the driver.

Only tables with a known bound (model parameters, per-class summaries) are
broadcast or collected.  The bound is checked at run time; past it the join is
left to Spark's planner (sort-merge with adaptive skew handling) and a collect
fails loudly instead of flooding the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model tables: a handful of models, 9 classes, at most a few thousand nodes.
MODEL_TABLE_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MODEL_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast hint when ``df`` has at most ``max_rows`` rows, else no hint."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, checking the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect to the driver")
    return rows

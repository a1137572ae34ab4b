"""Small-dimension handling: broadcast only behind a size check.

The airport dimension is bounded by the number of airports in the world, not by the
event volume, but it is still counted before it is broadcast. Above the limit the join
is left to Spark's shuffle strategies (with AQE able to re-plan at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, shipped whole to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """`dim` with a broadcast hint when it has at most `max_rows` rows (default
    MAX_BROADCAST_ROWS), else unchanged. The check stops counting after `max_rows + 1` rows.

    bound: a DataFrame with at least as many rows as `dim` (e.g. the table `dim` is
    grouped from) to count instead, which spares running the grouping just for the check.
    """
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    n = (dim if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim

"""Broadcast joins against sides whose size is bounded by construction.

Lookup tables read from files are joined plainly: Spark knows their size in
bytes and broadcasts them below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_known_small(dim: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction (a top-k,
    a fixed-size sample); the caller states the bound."""
    return F.broadcast(dim)

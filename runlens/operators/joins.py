"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for an explicit broadcast when the session sets none (bytes).
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None if it cannot tell."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes().toString())
    except Exception:
        return None


def broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        limit = int(str(raw).lower().rstrip("b"))
    except ValueError:
        limit = DEFAULT_BROADCAST_LIMIT
    return max(limit, 0) or 0


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast only when the estimated size is known to be under ``limit``
    (the session's broadcast threshold by default). Larger or unknown sides are left to
    the planner and adaptive execution, which fall back to a shuffled join and split
    skewed keys."""
    cap = broadcast_limit(df) if limit is None else limit
    size = estimated_bytes(df)
    if cap > 0 and size is not None and size <= cap:
        return F.broadcast(df)
    return df

"""Refreshing all dimensions from one pass over the events.

One aggregation collects the distinct members of every keyed dimension (folded key and
smallest spelling) together with the event days. Partial aggregation collapses the
repeats before the shuffle, so the result is small however many events there are, and
each loader reads only its own members from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import fold
from runlens.operators import dimensions as D
from runlens.operators.joins import broadcast_if_small
from runlens.operators.keys import with_dense_ids

# Load order of the refresh: the calendar first, then the keyed dimensions.
REFRESH_ORDER = ["date", "source", "status", "severity", "category", "entity", "resource", "operation"]


def member_candidates(events: DataFrame, load: Column | None = None) -> DataFrame:
    """(dim, _nk0, _nk1, load, v0, v1): distinct folded members of every keyed dimension, each
    with its smallest spelling, plus ('date', day, '', '', day, '') rows for event days.

    ``load`` tells which load an event belongs to; a member then gets the first load that has
    it and its smallest spelling there.

    Repeated spellings are removed first, by hash and before the shuffle. The smallest spelling
    needs a sort, which only sees what is left.
    """
    items = []
    for name, (event_cols, _, _) in D.DIMENSION_KEYS.items():
        v0 = F.col(event_cols[0])
        v1 = F.col(event_cols[1]) if len(event_cols) > 1 else F.lit("")
        items.append(F.when(v0.isNotNull() & v1.isNotNull(), F.struct(
            F.lit(name).alias("dim"), v0.alias("v0"), v1.alias("v1"))))
    day = F.to_date("EventTimeUtc").cast("string")
    items.append(F.when(day.isNotNull(), F.struct(
        F.lit("date").alias("dim"), day.alias("v0"), F.lit("").alias("v1"))))
    load = F.lit("") if load is None else load.cast("string")
    spellings = events.select(load.alias("load"), F.explode(F.array(*items)).alias("m")).where(
        F.col("m").isNotNull()).select("load", "m.*").distinct()
    return spellings.groupBy("dim", fold("v0").alias("_nk0"), fold("v1").alias("_nk1")).agg(
        F.min(F.struct("load", "v0", "v1")).alias("s")
    ).select("dim", "_nk0", "_nk1", "s.*")


def _known_members(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Folded natural keys of every existing keyed dimension, tagged by dimension."""
    parts = []
    for name in REFRESH_ORDER[1:]:
        _, dim_cols, _ = D.DIMENSION_KEYS[name]
        k1 = fold(dim_cols[1]) if len(dim_cols) > 1 else F.lit("")
        parts.append(dims[name].select(
            F.lit(name).alias("dim"), fold(dim_cols[0]).alias("_nk0"), k1.alias("_nk1")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dimension_stats(dims: Mapping[str, DataFrame]) -> DataFrame:
    """(dim, rows, max_key) of every existing keyed dimension: one tiny aggregate each."""
    parts = []
    for name in REFRESH_ORDER[1:]:
        key_col = D.DIMENSION_KEYS[name][2]
        parts.append(dims[name].agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(key_col), F.lit(0)).alias("max_key")
        ).select(F.lit(name).alias("dim"), "rows", "max_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_keyed_members(candidates: DataFrame, dims: Mapping[str, DataFrame]) -> tuple[DataFrame, dict]:
    """Unseen members of all keyed dimensions with their new keys, in one pass.

    The members are numbered once over (dimension, load, folded key); each dimension's keys
    then start after its own maximum. Returns the keyed rows (materialized) and the
    existing row counts per dimension.
    """
    stats = _dimension_stats(dims).collect()
    rows_before = {r["dim"]: int(r["rows"]) for r in stats}
    max_keys = {r["dim"]: int(r["max_key"]) for r in stats}
    fresh = candidates.where(F.col("dim") != "date").join(
        broadcast_if_small(_known_members(dims)), ["dim", "_nk0", "_nk1"], "left_anti"
    )
    numbered = with_dense_ids(fresh, ["dim", "load", "_nk0", "_nk1"], "_gid", 1)
    # One row per dimension (seven at most), so the broadcast size is bounded.
    firsts = numbered.groupBy("dim").agg(F.min("_gid").alias("_g0"))
    base = F.create_map(*[x for name, mx in max_keys.items() for x in (F.lit(name), F.lit(mx))])
    keyed = numbered.join(F.broadcast(firsts), "dim").withColumn(
        "key", (base[F.col("dim")] + F.col("_gid") - F.col("_g0") + 1).cast("int")
    ).drop("_gid", "_g0")
    return keyed.checkpoint(eager=True), rows_before


def added_members(keyed: DataFrame, name: str) -> DataFrame:
    """The rows that ``new_keyed_members`` adds to one dimension, with their ``load``."""
    _, dim_cols, key_col = D.DIMENSION_KEYS[name]
    cols = [F.col(v).alias(c) for v, c in zip(("v0", "v1"), dim_cols)]
    added = keyed.where(F.col("dim") == name).select("load", F.col("key").alias(key_col), *cols)
    return D.with_resource_attributes(added) if name == "resource" else added


def refresh_dimensions(
    spark: SparkSession,
    events: DataFrame,
    dims: Mapping[str, DataFrame],
    today: dt.date | str | None = None,
) -> tuple[dict[str, DataFrame], list[tuple[str, int, int, int]]]:
    """Rebuild the calendar and insert unseen members into the seven keyed dimensions.

    Returns the new dimensions and (dimension, rows_before, rows_added, rows_after) in
    load order. One aggregation over the events feeds every load, and all keyed loads
    share one anti join and one numbering.
    """
    candidates = member_candidates(events).checkpoint(eager=True)
    days = candidates.where(F.col("dim") == "date").select(
        F.col("v0").cast("date").cast("timestamp_ntz").alias("EventTimeUtc"))
    bounds = D.date_bounds(days, today).first()
    n_days = (bounds.max_date - bounds.min_date).days + 1
    bounds_df = spark.createDataFrame([(bounds.min_date, bounds.max_date)], "min_date date, max_date date")
    out: dict[str, DataFrame] = {"date": D.calendar(D.day_series(spark, bounds_df))}
    summary = [("date", 0, n_days, n_days)]
    keyed, rows_before = new_keyed_members(candidates, dims)
    added_counts = {r["dim"]: int(r["count"]) for r in keyed.groupBy("dim").count().collect()}
    for name in REFRESH_ORDER[1:]:
        existing = dims[name]
        out[name] = existing.unionByName(added_members(keyed, name).select(existing.columns))
        before, n_added = rows_before[name], added_counts.get(name, 0)
        summary.append((name, before, n_added, before + n_added))
    return out, summary

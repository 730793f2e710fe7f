"""Insert-only dimension maintenance and the calendar.

Members compare on folded text (lower case, trailing spaces removed). An unseen member
is stored in its smallest spelling in code-point order and keyed after the previous
maximum key, in code-point order of its folded value. Existing rows are never updated
or deleted, so loading the same events again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.text import fold
from runlens.operators.joins import broadcast_if_small
from runlens.operators.keys import with_dense_ids

# Days of the fallback calendar before ``today`` when no event is dated (31 days in all).
FALLBACK_DAYS = 30
# Days generated per task when the calendar is built.
DAYS_PER_PARTITION = 100_000


def _keys(cols: Sequence[str]) -> list[str]:
    return [f"_nk{i}" for i in range(len(cols))]


def distinct_members(df: DataFrame, cols: Sequence[str], with_keys: bool = False) -> DataFrame:
    """Distinct non-NULL members over ``cols``, folded for comparison, each shown in its
    smallest spelling (the whole tuple compared in code-point order).

    Repeated spellings are removed by hash before the shuffle, so a hot member costs one
    row per task, not one per event, and only distinct spellings are sorted.
    """
    keys = _keys(cols)
    rows = df.where(_all_not_null(cols)).select(*cols).distinct()
    grouped = rows.groupBy(*[fold(c).alias(k) for c, k in zip(cols, keys)]).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_m")
    )
    out = grouped.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in cols])
    return out if with_keys else out.drop(*keys)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def new_members(members: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Members (from ``distinct_members(..., with_keys=True)``) whose folded value
    matches no row of ``existing``; an anti join on the folded natural key."""
    keys = _keys(cols)
    known = existing.select(*[fold(c).alias(k) for c, k in zip(cols, keys)]).where(
        _all_not_null(keys)
    )
    return members.join(broadcast_if_small(known), keys, "left_anti")


def max_key(existing: DataFrame, key_col: str) -> int:
    """The largest key in use, 0 for an empty dimension (a single aggregated value)."""
    value = existing.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(new: DataFrame, existing: DataFrame, key_col: str, cols: Sequence[str]) -> DataFrame:
    """Key new members after the existing maximum: m+1, m+2, ... in code-point order of
    the folded natural key. Keys do not depend on partitioning."""
    keys = _keys(cols)
    start = max_key(existing, key_col) + 1
    numbered = with_dense_ids(new, [F.col(k) for k in keys], key_col, start)
    return numbered.withColumn(key_col, F.col(key_col).cast("int"))


def merge_dimension(
    existing: DataFrame,
    source: DataFrame,
    cols: Sequence[str],
    key_col: str,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge. Returns (the dimension after the load, the added rows).

    ``source`` holds the natural key columns under the dimension's names; ``enrich``
    adds attribute columns to new members (the resource attributes, for instance).
    """
    members = distinct_members(source, cols, with_keys=True)
    added = assign_keys(new_members(members, existing, cols), existing, key_col, cols)
    if enrich is not None:
        added = enrich(added)
    added = added.select(existing.columns)
    return existing.unionByName(added), added


# Natural keys of each keyed dimension: (event columns, dimension columns, key column).
DIMENSION_KEYS = {
    "category": (["Category"], ["Category"], "CategoryKey"),
    "status": (["Status"], ["Status"], "StatusKey"),
    "severity": (["Level"], ["Severity"], "SeverityKey"),
    "source": (["Source"], ["Source"], "SourceKey"),
    "entity": (["EntityType", "EntityName"], ["EntityType", "EntityName"], "EntityKey"),
    "operation": (["OperationName"], ["OperationName"], "OperationKey"),
    "resource": (["ResourceId"], ["ResourceId"], "ResourceKey"),
}


def _marker_segment(rid: Column, marker: str) -> Column:
    """Text between the first ``marker`` (any case) and the next ``/``; NULL without both."""
    pattern = f"(?i){marker}([^/]*)/"
    return F.when(rid.rlike(pattern), F.regexp_extract(rid, pattern, 1))


def resource_attributes(df: DataFrame, col: str = "ResourceId") -> DataFrame:
    """Add SubscriptionId, ResourceGroupName, ProviderNamespace, ResourceType and
    ResourceName parsed from the resource path in ``col``."""
    rid = F.col(col)
    provider = _marker_segment(rid, "/providers/")
    name = F.when(rid.contains("/"), F.substring_index(rid, "/", -1))
    out = df.withColumn("SubscriptionId", _marker_segment(rid, "/subscriptions/")).withColumn(
        "ResourceGroupName", _marker_segment(rid, "/resourceGroups/")
    ).withColumn("ProviderNamespace", provider).withColumn("ResourceName", name)
    # The type is what follows the first occurrence (anywhere, any case) of the provider
    # plus "/", without the final "/name"; NULL when nothing remains.
    marker = F.lower(F.concat(F.col("ProviderNamespace"), F.lit("/")))
    start = F.instr(F.lower(rid), marker)
    rest = F.substring(rid, start + F.length(marker), F.length(rid))
    typ = F.nullif(F.regexp_extract(rest, r"^(.*)/[^/]*$", 1), F.lit(""))
    resource_type = F.when(
        F.col("ProviderNamespace").isNotNull() & F.col("ResourceName").isNotNull()
        & (start > 0) & rest.contains("/"),
        typ,
    )
    return out.withColumn("ResourceType", resource_type)


def with_resource_attributes(keyed: DataFrame) -> DataFrame:
    return resource_attributes(keyed, "ResourceId")


def load_keyed_dimension(events: DataFrame, existing: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Load one keyed dimension from events; returns (full dimension, added rows)."""
    event_cols, dim_cols, key_col = DIMENSION_KEYS[name]
    source = events.select(*[F.col(e).alias(d) for e, d in zip(event_cols, dim_cols)])
    enrich = with_resource_attributes if name == "resource" else None
    return merge_dimension(existing, source, dim_cols, key_col, enrich)


def date_bounds(events: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """One row (min_date, max_date) of event days; with no dated event, ``today`` minus
    30 days to ``today``."""
    now = F.current_date() if today is None else F.lit(str(today)).cast("date")
    day = F.to_date(F.col("EventTimeUtc"))
    agg = events.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    missing = F.col("lo").isNull() | F.col("hi").isNull()
    return agg.select(
        F.when(missing, F.date_sub(now, FALLBACK_DAYS)).otherwise(F.col("lo")).alias("min_date"),
        F.when(missing, now).otherwise(F.col("hi")).alias("max_date"),
    )


def day_series(spark: SparkSession, bounds: DataFrame) -> DataFrame:
    """Every date from min_date to max_date inclusive, with no cap on the length.

    Only the two bounds reach the driver; the days are generated by a distributed
    range, so a series spanning centuries is split over many tasks.
    """
    lo, hi = bounds.first()
    n = (hi - lo).days + 1
    parts = max(1, -(-n // DAYS_PER_PARTITION))
    return spark.range(0, n, numPartitions=parts).select(
        F.date_add(F.lit(lo.isoformat()).cast("date"), F.col("id").cast("int")).alias("Date")
    )


def calendar(days: DataFrame) -> DataFrame:
    """Calendar rows for a ``Date`` column: key, parts and English names. Weeks are ISO
    weeks beside the calendar year; weekdays run Sunday = 1 to Saturday = 7."""
    d = F.col("Date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("DateKey"),
        d.alias("Date"),
        F.year(d).cast("smallint").alias("Year"),
        F.quarter(d).cast("tinyint").alias("Quarter"),
        F.month(d).cast("tinyint").alias("MonthNumber"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.weekofyear(d).cast("tinyint").alias("WeekOfYear"),
        F.dayofmonth(d).cast("tinyint").alias("DayOfMonth"),
        F.dayofweek(d).cast("tinyint").alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayName"),
    ).select([f.name for f in schemas.DIMENSIONS["date"].fields])


def load_dim_date(spark: SparkSession, events: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """The calendar over every day between the first and last event day."""
    return calendar(day_series(spark, date_bounds(events, today)))

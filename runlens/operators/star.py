"""The keyed fact and the report measures.

The fact swaps each event's dimension values for keys by left lookups on folded text,
so an unknown or NULL value gets a NULL key and the event stays. Measures are
aggregates evaluated under a grouping and filters on dimension attributes, as a report
would slice them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.text import fold, is_failure_status
from runlens.functions.time import date_key
from runlens.operators.joins import broadcast_if_small

# (event column, dimension, dimension natural column, key column) for one-column keys.
SINGLE_KEY_LOOKUPS = [
    ("Source", "source", "Source", "SourceKey"),
    ("Status", "status", "Status", "StatusKey"),
    ("Level", "severity", "Severity", "SeverityKey"),
    ("Category", "category", "Category", "CategoryKey"),
    ("ResourceId", "resource", "ResourceId", "ResourceKey"),
    ("OperationName", "operation", "OperationName", "OperationKey"),
]


def with_keys(events: DataFrame, dims: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Add the keys of the named dimensions (not of the entity) to the events."""
    for event_col, dim_name, natural, key in SINGLE_KEY_LOOKUPS:
        if dim_name in names:
            probe = f"_q_{key}"
            lookup = dims[dim_name].select(fold(natural).alias(probe), F.col(key))
            events = events.withColumn(probe, fold(event_col)).join(
                broadcast_if_small(lookup), probe, "left"
            ).drop(probe)
    return events


def fact_events(events: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One fact row per event with DateKey and the seven dimension keys.

    Each dimension is reduced to (folded natural key, key) before the join and is
    broadcast when its size estimate is under the threshold; otherwise the planner
    shuffles and adaptive execution splits skewed keys. Natural keys are unique per
    folded value, so no lookup repeats an event.
    """
    fact = with_keys(events.withColumn("DateKey", date_key(F.col("EventTimeUtc"))), dims, list(dims))
    entity = dims["entity"].select(
        fold("EntityType").alias("_q_et"), fold("EntityName").alias("_q_en"), F.col("EntityKey")
    )
    fact = (
        fact.withColumn("_q_et", fold("EntityType"))
        .withColumn("_q_en", fold("EntityName"))
        .join(broadcast_if_small(entity), ["_q_et", "_q_en"], "left")
        .drop("_q_et", "_q_en")
    )
    return fact.select(schemas.FACT_COLUMNS)


def failure_members(dim_status: DataFrame) -> DataFrame:
    """StatusKey of every status member that reads Failed or Error."""
    return dim_status.where(is_failure_status("Status")).select("StatusKey")


def filter_by_dimension(fact: DataFrame, dim: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Fact rows whose ``key`` points to a member of ``dim`` meeting ``predicate``
    (a semi join, so the fact is never widened or repeated)."""
    members = dim.where(predicate).select(key)
    return fact.join(broadcast_if_small(members), key, "left_semi")


def failed_events(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Fact rows whose status member is Failed or Error, with the member's own spelling."""
    members = dim_status.where(is_failure_status("Status")).select("StatusKey", "Status")
    return fact.join(broadcast_if_small(members), "StatusKey", "inner")


def with_failure_flag(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Add ``_failed``: the event's status member is Failed or Error. An event whose
    status was not loaded has no member and is not a failure."""
    flags = dim_status.select("StatusKey", is_failure_status("Status").alias("_failed"))
    flagged = fact.join(broadcast_if_small(flags), "StatusKey", "left")
    return flagged.withColumn("_failed", F.coalesce(F.col("_failed"), F.lit(False)))


def measure_aggregates(shown: Column) -> list[Column]:
    """events, failures and the two averages; success_rate follows from the first two. All but
    the failures count only the rows that are ``shown``."""
    return [
        F.count_if(shown).alias("events"),
        F.count_if(F.col("_failed")).alias("failures"),
        F.avg(F.when(shown, F.col("DurationSecDerived"))).alias("avg_duration_s"),
        F.avg(F.when(shown, F.col("IngestionLatencySec"))).alias("avg_ingestion_latency_s"),
    ]


def success_rate(events: Column, failures: Column) -> Column:
    """(events - failures) / events; 0 when there are no events."""
    return F.coalesce(
        F.try_divide((events - failures).cast("double"), events.cast("double")), F.lit(0.0)
    )


MEASURE_COLUMNS = ["events", "failures", "success_rate", "avg_duration_s", "avg_ingestion_latency_s"]

# Where each report attribute lives: dimension name and the fact key that reaches it.
ATTRIBUTES = {
    "Status": ("status", "StatusKey"),
    "Source": ("source", "SourceKey"),
    "Severity": ("severity", "SeverityKey"),
    "Category": ("category", "CategoryKey"),
    "EntityType": ("entity", "EntityKey"),
    "EntityName": ("entity", "EntityKey"),
    "OperationName": ("operation", "OperationKey"),
    "ResourceId": ("resource", "ResourceKey"),
    "SubscriptionId": ("resource", "ResourceKey"),
    "ResourceGroupName": ("resource", "ResourceKey"),
    "ProviderNamespace": ("resource", "ResourceKey"),
    "ResourceType": ("resource", "ResourceKey"),
    "ResourceName": ("resource", "ResourceKey"),
    "Date": ("date", "DateKey"),
    "Year": ("date", "DateKey"),
    "Quarter": ("date", "DateKey"),
    "MonthNumber": ("date", "DateKey"),
    "MonthName": ("date", "DateKey"),
    "WeekOfYear": ("date", "DateKey"),
    "DayOfMonth": ("date", "DateKey"),
    "DayOfWeek": ("date", "DateKey"),
    "DayName": ("date", "DateKey"),
}


def measures(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    by: Sequence[str] = (),
    filters: Mapping[str, Column] | None = None,
    keep_filters: bool = False,
) -> DataFrame:
    """The five measures overall or per dimension attributes ``by``.

    ``filters`` maps a dimension name to a predicate on its columns; a fact row passes
    when its key reaches a member meeting it (NULL keys never pass). Only the
    dimensions that ``by`` or ``filters`` name are joined.

    The failure measure replaces any slice or filter on the status attribute, as the
    report's measure does: grouped by Status, each row shows the failures of all statuses
    in its other slices; filtered to Succeeded, the failures stay. The success rate may then
    be negative. ``keep_filters=True`` keeps slice and filter inside the failure count.
    """
    rows = with_failure_flag(fact, dims["status"])
    filters = dict(filters or {})
    shown = F.lit(True)
    if "status" in filters and not keep_filters:
        members = dims["status"].select("StatusKey", filters.pop("status").alias("_shown"))
        rows = rows.join(broadcast_if_small(members), "StatusKey", "left")
        shown = F.coalesce(F.col("_shown"), F.lit(False))
    for dim_name, predicate in filters.items():
        key = _key_of(dim_name)
        rows = filter_by_dimension(rows, dims[dim_name], key, predicate)
    needed: dict[str, list[str]] = {}
    for attr in by:
        dim_name, _ = ATTRIBUTES[attr]
        needed.setdefault(dim_name, []).append(attr)
    for dim_name, attrs in needed.items():
        key = _key_of(dim_name)
        lookup = dims[dim_name].select(key, *attrs)
        rows = rows.join(broadcast_if_small(lookup), key, "left")
    grouped = rows.groupBy(*by).agg(*measure_aggregates(shown))
    if "Status" in by and not keep_filters:
        others = [c for c in by if c != "Status"]
        window = Window.partitionBy(*others) if others else Window.partitionBy()
        grouped = grouped.withColumn("failures", F.sum("failures").over(window).cast("bigint"))
    return grouped.select(
        *by, "events", "failures", success_rate(F.col("events"), F.col("failures")).alias("success_rate"),
        "avg_duration_s", "avg_ingestion_latency_s",
    )


def _key_of(dim_name: str) -> str:
    for _, (d, key) in ATTRIBUTES.items():
        if d == dim_name:
            return key
    raise KeyError(dim_name)


# (dimension, key column, member text columns) of the seven keyed dimensions, as a member
# report shows them; an entity reads "type/name".
MEMBER_TEXT = [
    ("category", "CategoryKey", ["Category"]),
    ("entity", "EntityKey", ["EntityType", "EntityName"]),
    ("operation", "OperationKey", ["OperationName"]),
    ("resource", "ResourceKey", ["ResourceId"]),
    ("severity", "SeverityKey", ["Severity"]),
    ("source", "SourceKey", ["Source"]),
    ("status", "StatusKey", ["Status"]),
]


def member_last_seen(fact: DataFrame) -> DataFrame:
    """(dimension, member_key, last_seen): the latest event day on which a fact row
    references each member. The seven keys of a row are unpivoted and reduced by one
    grouped aggregation, which combines map-side, so a member referenced by a third of
    all events costs one row per task."""
    refs = fact.select(
        F.to_date("EventTimeUtc").alias("day"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("dimension"), F.col(key).alias("member_key"))
            for name, key, _ in MEMBER_TEXT
        ])).alias("r"),
    ).select("day", "r.dimension", "r.member_key").where(F.col("member_key").isNotNull())
    return refs.groupBy("dimension", "member_key").agg(F.max("day").alias("last_seen"))


def stale_members(fact: DataFrame, dims: Mapping[str, DataFrame], days: int = 30) -> DataFrame:
    """Members of every keyed dimension that no event of the last ``days`` event days
    references, with the last day one did (NULL: never referenced).

    The window ends at the latest event day in the fact, so the report depends on the
    data and not on the clock; events without a time reference no day. The latest day
    is a scalar subquery over the per-member aggregate, not a global window.
    """
    seen = member_last_seen(fact)
    latest_day = seen.select(F.max("last_seen")).scalar()
    members = None
    for name, key, text in MEMBER_TEXT:
        part = dims[name].select(
            F.lit(name).alias("dimension"), F.col(key).alias("member_key"),
            F.concat_ws("/", *text).alias("member"),
        )
        members = part if members is None else members.unionByName(part)
    joined = members.join(seen, ["dimension", "member_key"], "left")
    recent = F.col("last_seen") > F.date_sub(latest_day, days)
    return joined.where(~F.coalesce(recent, F.lit(False))).select(
        "dimension", "member_key", "member", "last_seen"
    )

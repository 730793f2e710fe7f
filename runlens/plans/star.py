"""Star-schema jobs: dimension loads, the keyed fact and the report measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.text import fold, is_failure_status
from runlens.operators import dimensions as D
from runlens.operators import normalize, quality, trends
from runlens.operators import refresh as R
from runlens.operators import star as S
from runlens.operators.keys import with_dense_ids
from runlens.plans import common
from runlens.plans.landing import read_events, write_events
from runlens.session import work_dir
from runlens.sources import star_tables, tables

from runlens.plans.reference_sql import EVENT_FIELDS, EVENT_ROWS, first_scalar, keyed_load
from runlens.plans.reference_sql import resource_attributes as resource_attributes_sql

TODAY = "2026-04-01"

# Reference SQL (DuckDB, over the tables by name) of what some jobs return.
_EVENT_STATUS = f"coalesce({first_scalar('status', 'Status')}, status)"
_ENTITY_NAME = (f"CASE WHEN is_act THEN {first_scalar('activityName', 'ActivityName')} "
                f"ELSE {first_scalar('pipelineName', 'PipelineName')} END")
_ENTITY_TYPE = "CASE WHEN is_act THEN 'activity_run' ELSE 'pipeline_run' END"

EVENT_COUNT_SQL = f"""
WITH {EVENT_ROWS}
SELECT count(*) AS events FROM events_j
"""

_FAILED_EVENTS = f"""
WITH {EVENT_ROWS},
st AS (SELECT {_EVENT_STATUS} AS Status FROM events_j),
failed_members AS (
    SELECT lower(rtrim(Status)) AS k FROM dim_status
    WHERE lower(rtrim(Status)) IN ('failed', 'error')
)"""

FAILURE_COUNT_SQL = f"""{_FAILED_EVENTS}
SELECT count(*) FILTER (WHERE lower(rtrim(Status)) IN (SELECT k FROM failed_members)) AS failures
FROM st
"""

SUCCESS_RATE_SQL = f"""{_FAILED_EVENTS},
c AS (
    SELECT count(*) AS e,
           count(*) FILTER (WHERE lower(rtrim(Status)) IN (SELECT k FROM failed_members)) AS f
    FROM st
)
SELECT CASE WHEN e = 0 THEN 0.0 ELSE (e - f) / e::DOUBLE END AS success_rate FROM c
"""

NEW_STATUSES_SQL = f"""
WITH {EVENT_ROWS},
st AS (SELECT {_EVENT_STATUS} AS Status FROM events_j)
SELECT min(Status) AS Status FROM st
WHERE Status IS NOT NULL
  AND lower(rtrim(Status)) NOT IN (SELECT lower(rtrim(Status)) FROM dim_status)
GROUP BY lower(rtrim(Status))
"""

ENTITY_MEMBERS_SQL = f"""
WITH {EVENT_ROWS},
pairs AS (SELECT {_ENTITY_TYPE} AS EntityType, {_ENTITY_NAME} AS EntityName FROM events_j)
SELECT min({{'t': EntityType, 'n': EntityName}}).t AS EntityType,
       min({{'t': EntityType, 'n': EntityName}}).n AS EntityName
FROM pairs WHERE EntityType IS NOT NULL AND EntityName IS NOT NULL
GROUP BY lower(rtrim(EntityType)), lower(rtrim(EntityName))
"""

NEW_ENTITY_KEYS_SQL = f"""
WITH {EVENT_ROWS},
pairs AS (SELECT {_ENTITY_TYPE} AS EntityType, {_ENTITY_NAME} AS EntityName FROM events_j),
m AS (
    SELECT lower(rtrim(EntityType)) AS k1, lower(rtrim(EntityName)) AS k2,
           min({{'t': EntityType, 'n': EntityName}}) AS s
    FROM pairs WHERE EntityType IS NOT NULL AND EntityName IS NOT NULL GROUP BY 1, 2
),
fresh AS (
    SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM dim_entity d
        WHERE lower(rtrim(d.EntityType)) = m.k1 AND lower(rtrim(d.EntityName)) = m.k2)
),
top AS (SELECT coalesce(max(EntityKey), 0) AS mx FROM dim_entity)
SELECT CAST(top.mx + row_number() OVER (ORDER BY k1, k2) AS INTEGER) AS EntityKey,
       s.t AS EntityType, s.n AS EntityName
FROM fresh, top
"""

ENTITY_DIMENSION_SQL = f"""
SELECT * FROM dim_entity
UNION ALL
({NEW_ENTITY_KEYS_SQL})
"""

_LANDING_EVENTS = ("SELECT * FROM raw_diagnostics "
                   "WHERE lower(rtrim(category)) IN ('activityruns', 'pipelineruns')")

CATEGORY_DIMENSION_SQL = keyed_load(
    "dim_category", "CategoryKey", "Category",
    f"SELECT category AS Category FROM ({_LANDING_EVENTS})")

SEVERITY_DIMENSION_SQL = keyed_load(
    "dim_severity", "SeverityKey", "Severity",
    f"SELECT level AS Severity FROM ({_LANDING_EVENTS})")

SOURCE_DIMENSION_SQL = keyed_load(
    "dim_source", "SourceKey", "Source",
    f"SELECT coalesce(source, 'adf') AS Source FROM ({_LANDING_EVENTS})")

OPERATION_DIMENSION_SQL = keyed_load(
    "dim_operation", "OperationKey", "OperationName",
    f"SELECT operation_name AS OperationName FROM ({_LANDING_EVENTS})")

STATUS_DIMENSION_SQL = keyed_load(
    "dim_status", "StatusKey", "Status",
    f"WITH {EVENT_ROWS} SELECT {_EVENT_STATUS} AS Status FROM events_j")

RESOURCE_DIMENSION_SQL = keyed_load(
    "dim_resource", "ResourceKey", "ResourceId",
    f"SELECT resource_id AS ResourceId FROM ({_LANDING_EVENTS})",
    extra=resource_attributes_sql("fresh.ResourceId"),
)

AVG_DURATION_SQL = f"WITH {EVENT_FIELDS} SELECT avg(DurationSecDerived) AS avg_duration_s FROM events_f"

AVG_LATENCY_SQL = (f"WITH {EVENT_FIELDS} "
                   "SELECT avg(IngestionLatencySec) AS avg_ingestion_latency_s FROM events_f")

_REFS = [  # (dimension, key, event column, member column)
    ("category", "CategoryKey", "Category", "Category"),
    ("operation", "OperationKey", "OperationName", "OperationName"),
    ("resource", "ResourceKey", "ResourceId", "ResourceId"),
    ("severity", "SeverityKey", "Level", "Severity"),
    ("source", "SourceKey", "Source", "Source"),
    ("status", "StatusKey", "Status", "Status"),
]
_REF_ROWS = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS dimension, d.{k} AS member_key, CAST(e.EventTimeUtc AS DATE) AS day "
     f"FROM events_f e JOIN dim_{n} d ON lower(rtrim(e.{ec})) = lower(rtrim(d.{mc}))"
     for n, k, ec, mc in _REFS]
    + ["SELECT 'entity', d.EntityKey, CAST(e.EventTimeUtc AS DATE) FROM events_f e JOIN dim_entity d "
       "ON lower(rtrim(e.EntityType)) = lower(rtrim(d.EntityType)) "
       "AND lower(rtrim(e.EntityName)) = lower(rtrim(d.EntityName))"]
)
_MEMBER_ROWS = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS dimension, {k} AS member_key, {mc} AS member FROM dim_{n}" for n, k, _, mc in _REFS]
    + ["SELECT 'entity', EntityKey, concat_ws('/', EntityType, EntityName) FROM dim_entity"]
)

STALE_MEMBERS_SQL = f"""
WITH {EVENT_FIELDS},
refs AS ({_REF_ROWS}),
seen AS (SELECT dimension, member_key, max(day) AS last_seen FROM refs GROUP BY 1, 2),
members AS ({_MEMBER_ROWS}),
top AS (SELECT max(last_seen) AS d FROM seen)
SELECT m.dimension, m.member_key, m.member, s.last_seen
FROM members m LEFT JOIN seen s USING (dimension, member_key), top
WHERE NOT coalesce(s.last_seen > top.d - 30, false)
"""

FAILED_EVENT_MEMBERS_SQL = f"""
WITH {EVENT_FIELDS}
SELECT e.RawId, d.StatusKey, d.Status
FROM events_f e JOIN dim_status d ON lower(rtrim(e.Status)) = lower(rtrim(d.Status))
WHERE lower(rtrim(d.Status)) IN ('failed', 'error')
"""


def _member_spelling(name: str, table: str, col: str, event_col: str) -> str:
    """CTE ``mem_<name>``: folded key -> the member's text after a refresh (the stored
    spelling of an existing member, else the smallest spelling among the events)."""
    return f"""mem_{name} AS (
    SELECT m.k, coalesce(d.{col}, m.v) AS {col}
    FROM (SELECT lower(rtrim({event_col})) AS k, min({event_col}) AS v FROM events_f
          WHERE {event_col} IS NOT NULL GROUP BY 1) m
    LEFT JOIN (SELECT lower(rtrim({col})) AS k, {col} FROM {table}) d ON d.k = m.k
)"""


_MEASURES = """count(*) AS events,
       count(*) FILTER (WHERE lower(rtrim(e.Status)) IN ('failed', 'error')) AS failures,
       avg(e.DurationSecDerived) AS avg_duration_s,
       avg(e.IngestionLatencySec) AS avg_ingestion_latency_s"""


def _rate(events: str = "events", failures: str = "failures") -> str:
    return f"({events} - {failures}) / {events}::DOUBLE AS success_rate"


MEASURES_BY_STATUS_SQL = f"""
WITH {EVENT_FIELDS},
{_member_spelling("status", "dim_status", "Status", "Status")},
g AS (
    SELECT m.Status, {_MEASURES}
    FROM events_f e LEFT JOIN mem_status m ON m.k = lower(rtrim(e.Status))
    GROUP BY m.Status
),
t AS (SELECT sum(failures) AS total FROM g)
SELECT Status, events, CAST(t.total AS BIGINT) AS failures, {_rate("events", "t.total")},
       avg_duration_s, avg_ingestion_latency_s
FROM g, t
"""

MEASURES_BY_STATUS_KEPT_SQL = f"""
WITH {EVENT_FIELDS},
{_member_spelling("status", "dim_status", "Status", "Status")},
g AS (
    SELECT m.Status, {_MEASURES}
    FROM events_f e LEFT JOIN mem_status m ON m.k = lower(rtrim(e.Status))
    GROUP BY m.Status
)
SELECT Status, events, failures, {_rate()}, avg_duration_s, avg_ingestion_latency_s FROM g
"""

MEASURES_BY_SOURCE_SQL = f"""
WITH {EVENT_FIELDS},
{_member_spelling("source", "dim_source", "Source", "Source")},
g AS (
    SELECT m.Source, {_MEASURES}
    FROM events_f e LEFT JOIN mem_source m ON m.k = lower(rtrim(e.Source))
    GROUP BY m.Source
)
SELECT Source, events, failures, {_rate()}, avg_duration_s, avg_ingestion_latency_s FROM g
"""

MEASURES_BY_RESOURCE_GROUP_SQL = f"""
WITH {EVENT_FIELDS},
fresh AS (
    SELECT lower(rtrim(ResourceId)) AS k, min(ResourceId) AS ResourceId FROM events_f
    WHERE ResourceId IS NOT NULL GROUP BY 1
),
mem AS (
    SELECT f.k,
           CASE WHEN d.ResourceId IS NOT NULL THEN d.SubscriptionId ELSE n.SubscriptionId END AS SubscriptionId,
           CASE WHEN d.ResourceId IS NOT NULL THEN d.ResourceGroupName ELSE n.ResourceGroupName END
               AS ResourceGroupName
    FROM fresh f
    LEFT JOIN (SELECT lower(rtrim(ResourceId)) AS k, * FROM dim_resource) d ON d.k = f.k
    LEFT JOIN (SELECT k, {resource_attributes_sql('ResourceId')} FROM fresh) n ON n.k = f.k
),
g AS (
    SELECT m.SubscriptionId, m.ResourceGroupName, {_MEASURES}
    FROM events_f e LEFT JOIN mem m ON m.k = lower(rtrim(e.ResourceId))
    GROUP BY 1, 2
)
SELECT SubscriptionId, ResourceGroupName, events, failures, {_rate()}, avg_duration_s,
       avg_ingestion_latency_s
FROM g
"""

_ENTITY_MEMBERS = """mem_entity AS (
    SELECT m.k1, m.k2,
           CASE WHEN d.EntityKey IS NOT NULL THEN d.EntityType ELSE m.s.t END AS EntityType,
           CASE WHEN d.EntityKey IS NOT NULL THEN d.EntityName ELSE m.s.n END AS EntityName
    FROM (SELECT lower(rtrim(EntityType)) AS k1, lower(rtrim(EntityName)) AS k2,
                 min({'t': EntityType, 'n': EntityName}) AS s
          FROM events_f WHERE EntityType IS NOT NULL AND EntityName IS NOT NULL GROUP BY 1, 2) m
    LEFT JOIN (SELECT lower(rtrim(EntityType)) AS k1, lower(rtrim(EntityName)) AS k2, EntityKey,
                      EntityType, EntityName FROM dim_entity) d
      ON d.k1 = m.k1 AND d.k2 = m.k2
)"""

MEASURES_BY_DAY_ENTITY_SQL = f"""
WITH {EVENT_FIELDS},
{_ENTITY_MEMBERS},
g AS (
    SELECT CAST(e.EventTimeUtc AS DATE) AS Date, m.EntityType, m.EntityName, {_MEASURES}
    FROM events_f e LEFT JOIN mem_entity m
      ON m.k1 = lower(rtrim(e.EntityType)) AND m.k2 = lower(rtrim(e.EntityName))
    GROUP BY 1, 2, 3
)
SELECT Date, EntityType, EntityName, events, failures, {_rate()}, avg_duration_s,
       avg_ingestion_latency_s
FROM g
"""

MEASURES_FILTERED_SQL = f"""
WITH {EVENT_FIELDS},
{_ENTITY_MEMBERS},
c AS (
    SELECT {_MEASURES}
    FROM events_f e JOIN mem_entity m
      ON m.k1 = lower(rtrim(e.EntityType)) AND m.k2 = lower(rtrim(e.EntityName))
    WHERE lower(rtrim(m.EntityType)) = 'pipeline_run'
      AND CAST(e.EventTimeUtc AS DATE) BETWEEN DATE '2026-03-24' AND DATE '2026-03-30'
)
SELECT events, failures,
       CASE WHEN events = 0 THEN 0.0 ELSE (events - failures) / events::DOUBLE END AS success_rate,
       avg_duration_s, avg_ingestion_latency_s
FROM c
"""

# After a refresh every non-NULL status has a member, so failures follow the event status.
REPORT_MEASURES_SQL = f"""
WITH {EVENT_FIELDS},
c AS (
    SELECT count(*) AS events,
           count(*) FILTER (WHERE lower(rtrim(Status)) IN ('failed', 'error')) AS failures,
           avg(DurationSecDerived) AS avg_duration_s, avg(IngestionLatencySec) AS avg_ingestion_latency_s
    FROM events_f
)
SELECT events, failures,
       CASE WHEN events = 0 THEN 0.0 ELSE (events - failures) / events::DOUBLE END AS success_rate,
       avg_duration_s, avg_ingestion_latency_s
FROM c
"""

_EVENT_DAYS = f"""
WITH {EVENT_FIELDS},
b AS (
    SELECT coalesce(min(CAST(EventTimeUtc AS DATE)), DATE '2026-04-01' - 30) AS min_date,
           coalesce(max(CAST(EventTimeUtc AS DATE)), DATE '2026-04-01') AS max_date
    FROM events_f
)"""

DATE_BOUNDS_SQL = f"{_EVENT_DAYS} SELECT min_date, max_date FROM b"

DAY_SERIES_SQL = f"""{_EVENT_DAYS}
SELECT CAST(d AS DATE) AS Date FROM b, generate_series(b.min_date, b.max_date, INTERVAL 1 DAY) s(d)
"""

CALENDAR_SQL = f"""{_EVENT_DAYS},
days AS (SELECT CAST(d AS DATE) AS Date FROM b, generate_series(b.min_date, b.max_date, INTERVAL 1 DAY) s(d))
SELECT CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateKey, Date,
       year(Date) AS Year, quarter(Date) AS Quarter, month(Date) AS MonthNumber,
       monthname(Date) AS MonthName, week(Date) AS WeekOfYear, day(Date) AS DayOfMonth,
       dayofweek(Date) + 1 AS DayOfWeek, dayname(Date) AS DayName
FROM days
"""

RESOURCE_ATTRIBUTES_SQL = f"""
SELECT ResourceId, {resource_attributes_sql('ResourceId')}
FROM (SELECT DISTINCT resource_id AS ResourceId FROM raw_diagnostics WHERE resource_id IS NOT NULL)
"""

TRAILING_WEEK_SQL = f"""
WITH {EVENT_FIELDS},
-- Every status of the events has a member after the refresh.
daily AS (
    SELECT CAST(EventTimeUtc AS DATE) AS Date, count(*) AS events,
           count(*) FILTER (WHERE lower(rtrim(Status)) IN ('failed', 'error')) AS failures
    FROM events_f WHERE EventTimeUtc IS NOT NULL GROUP BY 1
),
days AS (
    SELECT CAST(d AS DATE) AS Date
    FROM (SELECT min(Date) AS lo, max(Date) AS hi FROM daily) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) s(d)
),
filled AS (
    SELECT Date, coalesce(events, 0) AS events, coalesce(failures, 0) AS failures FROM days LEFT JOIN daily USING (Date)
),
weekly AS (
    SELECT *, sum(events) OVER w AS events_7d, sum(failures) OVER w AS failures_7d FROM filled
    WINDOW w AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT CAST(year(Date) * 10000 + month(Date) * 100 + day(Date) AS INTEGER) AS DateKey, Date, events, failures,
       events_7d::BIGINT AS events_7d, failures_7d::BIGINT AS failures_7d,
       CASE WHEN events_7d = 0 THEN 0.0 ELSE (events_7d - failures_7d) / events_7d::DOUBLE END AS success_rate_7d,
       (events_7d - lag(events_7d, 7) OVER (ORDER BY Date))::BIGINT AS events_change
FROM weekly
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    common.start(spark)
    return normalize.events_normalized(common.raw(spark, data_dir))


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    events = _events(spark, data_dir)
    existing = common.dims(spark, data_dir)[name]
    full, _ = D.load_keyed_dimension(events, existing, name)
    path = work_dir(spark, f"dim_{name}")
    full.write.mode("overwrite").parquet(path)
    return tables.read_dimension(spark, path, name)


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension after inserting unseen event categories."""
    return _load(spark, data_dir, "category")


def load_dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity dimension after inserting unseen (type, name) pairs."""
    return _load(spark, data_dir, "entity")


def load_dim_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation dimension after inserting unseen operation names."""
    return _load(spark, data_dir, "operation")


def load_dim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity dimension after inserting unseen levels."""
    return _load(spark, data_dir, "severity")


def load_dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source dimension after inserting unseen sources."""
    return _load(spark, data_dir, "source")


def load_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status dimension after inserting unseen statuses."""
    return _load(spark, data_dir, "status")


def load_dim_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource dimension after inserting unseen resource paths with their attributes."""
    return _load(spark, data_dir, "resource")


def load_dim_date(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """The calendar over the event days, replacing any earlier one."""
    cal = D.load_dim_date(spark, _events(spark, data_dir), today)
    path = work_dir(spark, "dim_date")
    cal.write.mode("overwrite").parquet(path)
    return tables.read_dimension(spark, path, "date")


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entity pairs of the events, each in one stable spelling."""
    return D.distinct_members(_events(spark, data_dir), ["EntityType", "EntityName"])


def date_bounds(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """First and last event day (31-day fallback ending today)."""
    return D.date_bounds(_events(spark, data_dir), today)


def day_series(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Every day between the event date bounds."""
    return D.day_series(spark, D.date_bounds(_events(spark, data_dir), today))


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event statuses that the status dimension lacks."""
    events = _events(spark, data_dir)
    members = D.distinct_members(events, ["Status"], with_keys=True)
    return D.new_members(members, common.dims(spark, data_dir)["status"], ["Status"]).select("Status")


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New entity members keyed after the existing maximum."""
    events = _events(spark, data_dir)
    existing = common.dims(spark, data_dir)["entity"]
    cols = ["EntityType", "EntityName"]
    new = D.new_members(D.distinct_members(events, cols, with_keys=True), existing, cols)
    return D.assign_keys(new, existing, "EntityKey", cols).select("EntityKey", *cols)


def merge_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity dimension after merging the event levels twice in a row."""
    events = _events(spark, data_dir)
    source = events.select(F.col("Level").alias("Severity"))
    existing = common.dims(spark, data_dir)["severity"]
    once, _ = D.merge_dimension(existing, source, ["Severity"], "SeverityKey")
    once = once.checkpoint(eager=True)
    twice, _ = D.merge_dimension(once, source, ["Severity"], "SeverityKey")
    return twice


def resource_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of every distinct landing resource path."""
    common.start(spark)
    paths = common.raw(spark, data_dir).select(F.col("resource_id").alias("ResourceId")).where(
        F.col("ResourceId").isNotNull()
    ).distinct()
    return D.resource_attributes(paths).select(
        "ResourceId", "SubscriptionId", "ResourceGroupName", "ProviderNamespace",
        "ResourceType", "ResourceName",
    )


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed fact over the given (not refreshed) dimensions."""
    return S.fact_events(_events(spark, data_dir), common.dims(spark, data_dir))


def filter_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose status member is Failed or Error, with the member's spelling."""
    dims = common.dims(spark, data_dir)
    fact = S.fact_events(_events(spark, data_dir), dims)
    return S.failed_events(fact, dims["status"]).select("RawId", "StatusKey", "Status")


def stale_dimension_members(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Dimension members that no event of the last ``days`` event days references."""
    dims = common.dims(spark, data_dir)
    return S.stale_members(S.fact_events(_events(spark, data_dir), dims), dims, days)


def _failure_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures over the events; of the given dimensions they need the status alone."""
    dims = common.dims(spark, data_dir)
    return S.measures(S.with_keys(_events(spark, data_dir), dims, ["status"]), dims)


def events_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events measure: a fact has one row per event."""
    common.start(spark)
    return normalize.event_rows(common.raw(spark, data_dir)).agg(F.count(F.lit(1)).alias("events"))


def failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures measure over the events with the given status dimension."""
    return _failure_measures(spark, data_dir).select("failures")


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success measure over the events with the given status dimension."""
    return _failure_measures(spark, data_dir).select("success_rate")


def avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average derived duration of the events."""
    return _events(spark, data_dir).agg(F.avg("DurationSecDerived").alias("avg_duration_s"))


def avg_ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ingestion latency of the events."""
    return _events(spark, data_dir).agg(F.avg("IngestionLatencySec").alias("avg_ingestion_latency_s"))


def write_dimensions(dims: dict[str, DataFrame], root: str) -> None:
    """Write the dimensions in load order, one folder each."""
    for name in R.REFRESH_ORDER:
        dims[name].write.mode("overwrite").parquet(f"{root}/dim_{name}")


def read_written_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: tables.read_dimension(spark, f"{root}/dim_{name}", name) for name in R.REFRESH_ORDER}


def refresh_star(spark: SparkSession, data_dir: str, today: str = TODAY):
    """Normalize the landing table once, refresh and write all dimensions.
    Returns (work folder, events, refreshed dimensions, refresh summary)."""
    common.start(spark)
    root = work_dir(spark, "star")
    write_events(common.raw(spark, data_dir), f"{root}/events")
    events = read_events(spark, f"{root}/events")
    refreshed, summary = R.refresh_dimensions(spark, events, common.dims(spark, data_dir), today)
    write_dimensions(refreshed, root)
    return root, events, read_written_dimensions(spark, root), summary


def refresh_dimensions(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Refresh all eight dimensions; one row per dimension with its row counts."""
    _, _, _, summary = refresh_star(spark, data_dir, today)
    return spark.createDataFrame(
        summary, "dimension string, rows_before bigint, rows_added bigint, rows_after bigint"
    )


def build_star(spark: SparkSession, data_dir: str, today: str = TODAY):
    """Refresh the dimensions, then write the fact. Returns (fact, dimensions)."""
    root, events, dims, _ = refresh_star(spark, data_dir, today)
    S.fact_events(events, dims).write.mode("overwrite").parquet(f"{root}/fact")
    fact = spark.read.parquet(f"{root}/fact").select(schemas.FACT_COLUMNS)
    return fact, dims


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end star load; returns the written fact."""
    fact, _ = build_star(spark, data_dir)
    return fact


def report_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline measures over the freshly built star schema."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims)


def measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per status; failures ignore the status slice."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims, by=["Status"])


def measures_by_status_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per status with the slice kept inside the failure count."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims, by=["Status"], keep_filters=True)


def measures_by_day_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per calendar day and entity."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims, by=["Date", "EntityType", "EntityName"])


def measures_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per source member."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims, by=["Source"])


def measures_by_resource_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per subscription and resource group."""
    fact, dims = build_star(spark, data_dir)
    return S.measures(fact, dims, by=["SubscriptionId", "ResourceGroupName"])


def measures_filtered(spark: SparkSession, data_dir: str, first_day: str = "2026-03-24",
                      last_day: str = "2026-03-30") -> DataFrame:
    """Measures of pipeline events in a date range, filtered through the dimensions."""
    fact, dims = build_star(spark, data_dir)
    filters = {
        "entity": fold("EntityType") == "pipeline_run",
        "date": F.col("Date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")),
    }
    return S.measures(fact, dims, filters=filters)


def incremental_dimension_loads(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily entity loads in landing-day order, computed in one pass.

    Sequential insert-only loads are equivalent to: each member belongs to the first
    landing day it appears on, is spelled as its smallest spelling of that day, and is
    keyed after the maximum in (day, folded type, folded name) order. The dimension is
    written with one folder per load; the given rows have a folder without a day.
    """
    existing = common.dims(spark, data_dir)["entity"]
    members = R.member_candidates(_events(spark, data_dir), F.to_date("IngestUtc")).where("dim = 'entity'")
    new = D.new_members(members.select("load", "_nk0", "_nk1", F.col("v0").alias("EntityType"),
                                       F.col("v1").alias("EntityName")), existing, ["EntityType", "EntityName"])
    start = D.max_key(existing, "EntityKey") + 1
    keyed = with_dense_ids(new, ["load", "_nk0", "_nk1"], "EntityKey", start)
    added = keyed.select(F.col("EntityKey").cast("int"), "EntityType", "EntityName",
                         F.col("load").cast("date").alias("first_load"))
    path = out or work_dir(spark, "dim_entity_loads")
    whole = existing.withColumn("first_load", F.lit(None).cast("date")).unionByName(added)
    whole.write.mode("overwrite").partitionBy("first_load").parquet(path)
    return spark.read.schema(whole.schema).parquet(path).select(whole.columns)


def incremental_star_load(spark: SparkSession, data_dir: str, out: str | None = None,
                          today: str = TODAY) -> DataFrame:
    """Load the events by landing day into lasting star tables under ``out``, and return the fact.

    Call it again with the same ``out`` to go on from there: days loaded before stay as they are.
    """
    common.start(spark)
    root = out or work_dir(spark, "star_tables")
    star_tables.start_tables(spark, root, common.dims(spark, data_dir))
    staged = work_dir(spark, "events")
    write_events(common.raw(spark, data_dir), staged)
    star_tables.load_events(spark, read_events(spark, staged), root, F.to_date("IngestUtc"), today)
    return star_tables.read_fact(spark, root).select(
        "RawId", F.to_date("IngestUtc").alias("load_date"), "DateKey", "SourceKey", "EntityKey", "StatusKey",
        "SeverityKey", "CategoryKey", "ResourceKey", "OperationKey",
    )


def trailing_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and failures of every calendar day and of the week up to it, with the change
    against the week before."""
    fact, dims = build_star(spark, data_dir)
    dims["date"].createOrReplaceTempView(CALENDAR_VIEW)
    return trends.trailing_report(fact, dims)


def check_star_rules(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Rule violations in the dimensions that a refresh would write, before it writes any."""
    refreshed, _ = R.refresh_dimensions(spark, _events(spark, data_dir), common.dims(spark, data_dir), today)
    return quality.check_star_rules(refreshed)


CALENDAR_VIEW = "DimDate"
VIEW_NAMES = [
    "RawDiagnostics", "vw_RawDiagnostics_Unwrapped", "vw_ADF_ActivityRuns_Normalized",
    "vw_ADF_PipelineRuns_Normalized", "vw_EventsNormalized", "vw_ActivityRuns_Latest",
    "vw_PipelineRuns_Latest", "vw_FactEvents_Keyed", "DimCategory", "DimStatus",
    "DimSeverity", "DimSource", "DimEntity", "DimOperation", "DimResource", CALENDAR_VIEW,
]


def register_views(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Register the landing table, the seven views, the dimensions and the calendar as temp
    views, then count the rows behind each name through SQL."""
    from runlens.operators import latest

    common.start(spark)
    raw = common.raw(spark, data_dir)
    dims = common.dims(spark, data_dir)
    events = normalize.events_normalized(raw)
    views = {
        "RawDiagnostics": raw,
        "vw_RawDiagnostics_Unwrapped": normalize.unwrap_payload(raw),
        "vw_ADF_ActivityRuns_Normalized": normalize.activity_runs(raw),
        "vw_ADF_PipelineRuns_Normalized": normalize.pl_runs(raw),
        "vw_EventsNormalized": events,
        "vw_ActivityRuns_Latest": latest.latest_activity_runs(events),
        "vw_PipelineRuns_Latest": latest.latest_pipeline_runs(events),
        "vw_FactEvents_Keyed": S.fact_events(events, dims),
        CALENDAR_VIEW: D.load_dim_date(spark, events, today),
    }
    for name in ["category", "status", "severity", "source", "entity", "operation", "resource"]:
        views["Dim" + name.capitalize()] = dims[name]
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in VIEW_NAMES
    )
    return spark.sql(sql)

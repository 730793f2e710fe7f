"""Report jobs over the normalized events: run state and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens import schemas
from runlens.operators import history, latest, normalize, reports, runs
from runlens.plans import common
from runlens.plans.reference_sql import EVENT_FIELDS, latest_sql
from runlens.session import work_dir

# Reference SQL (DuckDB, over the tables by name) of what some jobs return.
LATEST_PIPELINE_RUNS_SQL = latest_sql("pipeline_run", "PipelineRunId")
LATEST_ACTIVITY_RUNS_SQL = latest_sql("activity_run", "PipelineRunId")
LATEST_ACTIVITY_RUNS_BY_ACTIVITY_SQL = latest_sql("activity_run", "ActivityRunId", "ActivityRunId, ")

PIPELINE_HEALTH_SQL = f"""
WITH {EVENT_FIELDS}
SELECT min(EntityName) AS PipelineName, count(*) AS events,
       count(*) FILTER (WHERE lower(rtrim(Status)) IN ('failed', 'error')) AS failures,
       (count(*) - count(*) FILTER (WHERE lower(rtrim(Status)) IN ('failed', 'error')))
           / count(*)::DOUBLE AS success_rate,
       avg(DurationSecDerived) AS avg_duration_s, avg(IngestionLatencySec) AS avg_ingestion_latency_s
FROM events_f WHERE NOT is_act
GROUP BY lower(rtrim(EntityName))
"""

FAILED_ACTIVITY_ERRORS_SQL = f"""
WITH {EVENT_FIELDS}
SELECT RawId, PipelineRunId, ActivityRunId, EntityName, ActivityType, EventTimeUtc, ResourceId,
       ErrorMessage
FROM events_f WHERE is_act AND lower(rtrim(Status)) IN ('failed', 'error')
"""

COPY_VOLUME_SQL = f"""
WITH {EVENT_FIELDS}
SELECT CAST(EventTimeUtc AS DATE) AS Date, ActivityType, count(*) AS copy_events,
       sum(RowsCopied)::BIGINT AS rows_copied,
       coalesce(sum(CopyDurationSec), 0)::BIGINT AS copy_seconds,
       coalesce(sum(QueuingDurationSec), 0)::BIGINT AS queue_seconds
FROM events_f WHERE is_act AND RowsCopied IS NOT NULL
GROUP BY 1, 2
"""

LATENCY_BY_HOUR_SQL = f"""
WITH {EVENT_FIELDS}
SELECT date_trunc('hour', IngestUtc) AS hour, count(*) AS events,
       count(IngestionLatencySec) AS dated, avg(IngestionLatencySec) AS avg_latency_s,
       max(IngestionLatencySec) AS max_latency_s,
       count(*) FILTER (WHERE IngestionLatencySec > 3600) AS late_events
FROM events_f GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH {EVENT_FIELDS}
SELECT Source, CAST(EventTimeUtc AS DATE) AS Date, count(*) AS events,
       count(*) FILTER (WHERE IngestionLatencySec > 3600) AS late_events,
       max(IngestionLatencySec) AS max_latency_s
FROM events_f WHERE IngestionLatencySec IS NOT NULL
GROUP BY 1, 2
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {EVENT_FIELDS},
entered AS (
    SELECT lower(rtrim(PipelineRunId)) AS run, lower(rtrim(Status)) AS status_k,
           min(PipelineRunId) AS PipelineRunId, min(EntityName) AS PipelineName,
           min(Status) AS Status, min(EventTimeUtc) AS entered_utc, count(*) AS events
    FROM events_f
    WHERE EntityType = 'pipeline_run' AND PipelineRunId IS NOT NULL AND Status IS NOT NULL
          AND EventTimeUtc IS NOT NULL
    GROUP BY 1, 2
)
SELECT min(PipelineRunId) OVER (PARTITION BY run) AS PipelineRunId,
       min(PipelineName) OVER (PARTITION BY run) AS PipelineName,
       CAST(row_number() OVER w AS INTEGER) AS step, Status, entered_utc,
       date_diff('second', date_trunc('second', entered_utc),
                 date_trunc('second', lead(entered_utc) OVER w)) AS seconds_in_status,
       events
FROM entered
WINDOW w AS (PARTITION BY run ORDER BY entered_utc, status_k)
"""

UNIQUE_EVENTS_SQL = f"""
WITH {EVENT_FIELDS},
e AS (
    SELECT *, CASE WHEN is_act THEN ActivityRunId ELSE PipelineRunId END AS RunId FROM events_f
),
ranked AS (
    SELECT *, count(*) OVER change AS copies, row_number() OVER (change ORDER BY IngestUtc, RawId) AS n
    FROM e
    WINDOW change AS (PARTITION BY
        EntityType, lower(rtrim(RunId)),
        CASE WHEN lower(rtrim(Status)) = 'error' THEN 'failed' ELSE lower(rtrim(Status)) END,
        CASE WHEN RunId IS NULL OR Status IS NULL THEN RawId END)
)
SELECT RawId, EntityType, EntityName, RunId, PipelineRunId, Status, EventTimeUtc, IngestUtc,
       DurationSecDerived, copies
FROM ranked WHERE n = 1
"""

_LATEST_RUNS = f"""
WITH {EVENT_FIELDS},
ranked AS (
    SELECT *, lower(rtrim(PipelineRunId)) AS run, lower(rtrim(Status)) IN ('failed', 'error') AS failed,
           row_number() OVER (
               PARTITION BY is_act, lower(rtrim(CASE WHEN is_act THEN ActivityRunId ELSE PipelineRunId END))
               ORDER BY EventTimeUtc DESC NULLS LAST, IngestUtc DESC NULLS LAST, RawId DESC) AS rn
    FROM events_f WHERE CASE WHEN is_act THEN ActivityRunId ELSE PipelineRunId END IS NOT NULL
),
runs AS (SELECT * FROM ranked WHERE rn = 1)"""

RUN_REPORT_SQL = f"""{_LATEST_RUNS},
acts AS (
    SELECT run, count(*) AS activities, count(*) FILTER (WHERE failed) AS failed_activities,
           coalesce(sum(RowsCopied), 0)::BIGINT AS rows_copied
    FROM runs WHERE is_act GROUP BY run
),
first_failed AS (
    SELECT run, EntityName, ErrorMessage,
           row_number() OVER (PARTITION BY run ORDER BY EventTimeUtc NULLS LAST, RawId) AS n
    FROM runs WHERE is_act AND failed
)
SELECT k.run AS PipelineRunId, p.EntityName AS PipelineName, p.Status,
       coalesce(activities, 0) AS activities, coalesce(failed_activities, 0) AS failed_activities,
       coalesce(rows_copied, 0) AS rows_copied, f.EntityName AS FailedActivity, f.ErrorMessage
FROM (SELECT DISTINCT lower(rtrim(PipelineRunId)) AS run FROM events_f WHERE PipelineRunId IS NOT NULL) k
LEFT JOIN runs p ON p.run = k.run AND NOT p.is_act
LEFT JOIN acts a ON a.run = k.run
LEFT JOIN first_failed f ON f.run = k.run AND f.n = 1
"""

PIPELINE_OUTAGES_SQL = f"""{_LATEST_RUNS},
counted AS (
    SELECT lower(rtrim(ResourceId)) AS ResourceId, lower(rtrim(EntityName)) AS PipelineName, run, EventTimeUtc,
           coalesce(failed, false) AS failed
    FROM runs
    WHERE NOT is_act AND ResourceId IS NOT NULL AND EntityName IS NOT NULL AND EventTimeUtc IS NOT NULL
          AND (failed OR lower(rtrim(Status)) = 'succeeded')
),
islands AS (
    SELECT *, row_number() OVER w - row_number() OVER (
                  PARTITION BY ResourceId, PipelineName, failed ORDER BY EventTimeUtc, run) AS island,
           lead(EventTimeUtc) OVER w AS following
    FROM counted WINDOW w AS (PARTITION BY ResourceId, PipelineName ORDER BY EventTimeUtc, run)
),
outages AS (
    SELECT ResourceId, PipelineName, first(run ORDER BY EventTimeUtc, run) AS first_failed_run,
           min(EventTimeUtc) AS started, count(*) AS failed_runs,
           last(following ORDER BY EventTimeUtc, run) AS recovered
    FROM islands WHERE failed GROUP BY ResourceId, PipelineName, island
)
SELECT *, date_diff('second', date_trunc('second', started), date_trunc('second', recovered)) AS recovery_s
FROM outages
"""

PEAK_CONCURRENCY_SQL = f"""{_LATEST_RUNS},
spans AS (
    SELECT coalesce(lower(rtrim(ResourceId)), '-') AS r, StartUtc, EndUtc FROM runs
    WHERE is_act AND DurationSecDerived IS NOT NULL AND StartUtc < EndUtc
),
moments AS (
    SELECT r, t, sum(d) AS d FROM (
        SELECT r, StartUtc AS t, 1 AS d FROM spans UNION ALL SELECT r, EndUtc, -1 FROM spans
    ) GROUP BY r, t
),
swept AS (
    SELECT r, t, sum(d) OVER w AS active, lead(t) OVER w AS until FROM moments
    WINDOW w AS (PARTITION BY r ORDER BY t)
)
SELECT nullif(s.r, '-') AS ResourceId, any_value(n.n) AS activity_runs, max(active)::BIGINT AS peak,
       first(t ORDER BY active DESC, t) AS peak_from,
       sum(CASE WHEN active > 0 THEN epoch_us(until) - epoch_us(t) END) / 1e6 AS busy_s
FROM swept s JOIN (SELECT r, count(*) AS n FROM spans GROUP BY r) n ON n.r = s.r
GROUP BY s.r
"""

RECURRING_ERRORS_SQL = f"""
WITH {EVENT_FIELDS}
SELECT regexp_replace(regexp_replace(regexp_replace(ErrorMessage, '[\\n\\r].*', '', 's'), '''[^'']*''', '''?''', 'g'),
                      '[0-9]+', '#', 'g') AS pattern,
       count(*) AS events, count(DISTINCT lower(rtrim(PipelineRunId))) AS pipeline_runs,
       min(IngestUtc) AS first_landed, max(IngestUtc) AS last_landed, min(RawId) AS example_id
FROM events_f WHERE is_act AND lower(rtrim(Status)) IN ('failed', 'error') GROUP BY 1
"""

_PIPELINES = f"""{_LATEST_RUNS},
pipelines AS (
    SELECT lower(rtrim(ResourceId)) AS ResourceId, lower(rtrim(EntityName)) AS PipelineName, run AS PipelineRunId,
           lower(rtrim(Status)) AS status, EventTimeUtc, DurationSecDerived
    FROM runs WHERE NOT is_act AND ResourceId IS NOT NULL AND EntityName IS NOT NULL AND EventTimeUtc IS NOT NULL
)"""

SLOW_RUNS_SQL = f"""{_PIPELINES},
judged AS (
    SELECT *, median(DurationSecDerived) OVER w AS usual_s, count(*) OVER w AS n
    FROM pipelines WHERE status = 'succeeded' AND DurationSecDerived >= 0
    WINDOW w AS (PARTITION BY ResourceId, PipelineName ORDER BY EventTimeUtc, PipelineRunId
                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT PipelineRunId, ResourceId, PipelineName, EventTimeUtc, DurationSecDerived AS duration_s, usual_s
FROM judged WHERE n >= 5 AND DurationSecDerived > 2 * usual_s
"""

OVERDUE_PIPELINES_SQL = f"""{_PIPELINES},
gaps AS (
    SELECT *, date_diff('second', date_trunc('second', EventTimeUtc), date_trunc('second', lead(EventTimeUtc) OVER w)) AS gap
    FROM pipelines WHERE EventTimeUtc > TIMESTAMP '1900-01-01' AND EventTimeUtc <= TIMESTAMP '2026-04-01'
    WINDOW w AS (PARTITION BY ResourceId, PipelineName ORDER BY EventTimeUtc, PipelineRunId)
),
found AS (
    SELECT ResourceId, PipelineName, count(*) AS runs, max(EventTimeUtc) AS last_run, median(gap)::DOUBLE AS usual_gap_s,
           date_diff('second', date_trunc('second', max(EventTimeUtc)), TIMESTAMP '2026-04-01') AS silence_s
    FROM gaps GROUP BY ResourceId, PipelineName
)
SELECT *, silence_s > 3 * usual_gap_s AS overdue FROM found
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    common.start(spark)
    return normalize.events_normalized(common.raw(spark, data_dir))


def latest_pl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pipeline event of every pipeline run."""
    return latest.latest_pipeline_runs(_events(spark, data_dir))


def latest_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity event of every pipeline run (activity name in PipelineName)."""
    return latest.latest_activity_runs(_events(spark, data_dir))


def latest_activity_runs_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event of every activity run."""
    return latest.latest_activity_runs(_events(spark, data_dir), by="ActivityRunId")


def publish_latest_runs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the latest pipeline-run and activity-run tables to ``out``, replacing them there;
    return the pipeline one."""
    common.start(spark)
    root = out or work_dir(spark, "latest")
    events = normalize.events_normalized(common.raw(spark, data_dir))
    latest.latest_pipeline_runs(events).write.mode("overwrite").parquet(f"{root}/pipeline_runs_latest")
    latest.latest_activity_runs(events).write.mode("overwrite").parquet(f"{root}/activity_runs_latest")
    return spark.read.parquet(f"{root}/pipeline_runs_latest").select(schemas.LATEST_COLUMNS)


def pl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: events, failures, success rate, average duration and latency."""
    common.start(spark)
    return reports.pl_health_report(normalize.pl_runs(common.raw(spark, data_dir)))


def failed_activity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed activity event with its error message."""
    return reports.failed_activity_errors(_events(spark, data_dir))


def copy_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy volume per day and activity type."""
    return reports.copy_volume_by_day(_events(spark, data_dir))


def latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion lag per landing hour."""
    return reports.latency_by_hour(_events(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per source."""
    return reports.approx_latency_quantiles(_events(spark, data_dir))


def approx_distinct_runs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pipeline runs per day."""
    return reports.approx_distinct_runs_by_day(_events(spark, data_dir))


def late_arrivals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late landings (over an hour after the event) per source and event day."""
    return reports.late_arrivals_by_source(_events(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered statuses of every pipeline run and the seconds spent in each."""
    return reports.status_transitions(_events(spark, data_dir))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per pipeline, over the latest state of each run."""
    return reports.run_duration_percentiles(latest.latest_pipeline_runs(_events(spark, data_dir)))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline run: state, activities, failures, copied rows and the first failure."""
    return runs.run_report(_events(spark, data_dir))


def unique_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the event table with one row per state change to ``out``, replacing it there."""
    path = out or work_dir(spark, "unique_events")
    unique = runs.unique_events(_events(spark, data_dir))
    unique.write.mode("overwrite").parquet(path)
    return spark.read.schema(unique.schema).parquet(path)


def pl_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of every pipeline, from the first failed run to the next successful one."""
    return runs.pipeline_outages(_events(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory: the most activity runs active at once, when, and the busy time."""
    return runs.peak_concurrency(_events(spark, data_dir))


def recurring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring patterns among the errors of failed activities."""
    return runs.recurring_errors(_events(spark, data_dir))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful pipeline runs that took over twice as long as the pipeline's recent ones."""
    return runs.slow_runs(_events(spark, data_dir))


def pl_overdue(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Pipelines with the time since their last run, and whether a run is overdue at ``as_of``."""
    return runs.overdue_pipelines(_events(spark, data_dir), as_of)


def usage_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity runs, run time and copied rows per tag value."""
    return runs.usage_by_tag(_events(spark, data_dir))


def history_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the landing days that the summaries at ``out`` lack into them, and return the monthly
    figures per factory from the summaries alone."""
    common.start(spark)
    path = out or work_dir(spark, "history")
    new = history.unmerged(common.raw(spark, data_dir), path)
    history.merge_days(normalize.events_normalized(new), path)
    return history.monthly_report(history.read_summaries(spark, path))

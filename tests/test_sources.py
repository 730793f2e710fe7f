"""Written forms of the landing table and of exported records, on small rows."""

from __future__ import annotations

import datetime as dt
import json

from runlens import schemas
from runlens.plans import common, landing, reports, star, streams
from runlens.sources.tables import append_raw, cluster_raw, read_landing


def test_blank_and_missing_categories_share_a_partition(spark, scratch):
    rows = [(i, c, None) for i, c in enumerate(["", None, "PipelineRuns", "", None, "  "])]
    raw = spark.createDataFrame(rows, "id int, category string, event_time_utc timestamp_ntz").coalesce(1)
    cluster_raw(raw, f"{scratch}/raw")
    got = spark.read.parquet(f"{scratch}/raw").collect()
    assert sorted((r.id, r.category) for r in got if r.category) == [(2, "PipelineRuns"), (5, "  ")]
    assert len(got) == len(rows)


def _landing_row(i: int, source: str) -> tuple:
    return (i, dt.datetime(2026, 3, 1), source, *[None] * 7, "{}")


def test_landed_batches_stay_and_a_replayed_one_is_replaced(spark, scratch):
    for batch, rows in ((0, [1, 2]), (1, [3]), (0, [1, 2])):
        append_raw(spark.createDataFrame([_landing_row(i, f"s{batch}") for i in rows], schemas.LANDING), scratch, batch)
    landed = read_landing(spark, scratch)
    assert sorted((r.batch_id, r.id, r.source) for r in landed.collect()) == [(0, 1, "s0"), (0, 2, "s0"), (1, 3, "s1")]


def test_registered_views_answer_queries_by_their_names(spark, data_root):
    counts = {r.view_name: r.row_count for r in star.register_views(spark, f"{data_root}/sf0.001").collect()}
    assert set(counts) == set(star.VIEW_NAMES) and counts["vw_EventsNormalized"] == counts["vw_FactEvents_Keyed"]
    days = spark.sql("SELECT count(*), datediff(max(Date), min(Date)) + 1 FROM DimDate").first()
    assert days[0] == days[1] == counts["DimDate"]
    assert spark.sql("SELECT count(*) FROM vw_PipelineRuns_Latest WHERE rn <> 1").first()[0] == 0


def test_jobs_replace_or_extend_their_tables_at_a_named_place(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for job in (landing.normalize_landing, reports.publish_latest_runs, reports.unique_events, star.incremental_dimension_loads):
        once, again = (job(spark, folder, f"{scratch}/{job.__name__}").count() for _ in range(2))
        assert once == again > 0


def test_loads_that_bring_nothing_new(spark, data_root, scratch):
    folder = f"{scratch}/data"
    known = star.load_dim_entity(spark, f"{data_root}/sf0.001")
    known.write.parquet(f"{folder}/dim_entity.parquet")
    common.raw(spark, f"{data_root}/sf0.001").write.parquet(f"{folder}/raw_diagnostics.parquet")
    loaded = star.incremental_dimension_loads(spark, folder)
    assert loaded.count() == known.count() and loaded.where("first_load is not null").count() == 0


def test_latest_runs_of_a_stream_without_pipeline_runs(spark, scratch):
    spark.createDataFrame([_landing_row(1, "s")], schemas.LANDING).write.parquet(f"{scratch}/raw_diagnostics.parquet")
    assert streams.stream_latest_runs(spark, scratch).count() == 0

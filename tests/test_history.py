"""Daily summaries against exact figures, and messages set aside on ingest."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import history
from runlens.plans import common, ingest, landing, reports
from runlens.sources import tables
from tests.helpers import messages, same_rows


def _fold(value):
    return value and value.rstrip(" ").lower()


def test_monthly_figures_from_summaries_match_the_events(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    exact = defaultdict(lambda: [0, 0, set(), []])
    for r in landing.events_normalized(spark, folder).collect():
        group = exact[r.EventTimeUtc and r.EventTimeUtc.date().replace(day=1), _fold(r.ResourceId)]
        group[0] += 1
        group[1] += _fold(r.Status) in ("failed", "error")
        group[2] |= {_fold(r.PipelineRunId)} - {None}
        group[3] += [r.DurationSecDerived] if r.DurationSecDerived is not None else []
    got = reports.history_rollup(spark, folder, f"{scratch}/days")
    rows = got.collect()
    assert {(r.month, r.ResourceId) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        events, failures, runs, durations = exact[r.month, r.ResourceId]
        assert (r.events, r.failures) == (events, failures)
        assert abs(r.pl_runs - len(runs)) <= max(1, 0.05 * len(runs))
        if not durations:
            assert r.p95_duration_s is None
            continue
        rank, n = math.ceil(0.95 * len(durations)), len(durations)
        below, upto = sum(d < r.p95_duration_s for d in durations), sum(d <= r.p95_duration_s for d in durations)
        assert r.p95_duration_s in durations and below + 1 - 0.01 * n <= rank <= upto + 0.01 * n
    # Every day is known now: nothing is read again, and the figures stay.
    assert history.unmerged(common.raw(spark, folder), f"{scratch}/days").count() == 0
    assert same_rows(got, reports.history_rollup(spark, folder, f"{scratch}/days"))


def test_faulty_lines_and_records_are_set_aside_and_the_rest_lands(spark, scratch):
    # Made-up message bodies, some deliberately broken, for the test.
    long = "x" * 70
    bodies = [
        '{"records":[{"status":"ok"},{"status":"%s","level":"%s"}]}\n\nnot json' % (long, long),
        '{}\n{"records":[]}\n[1]\n{"records":null}\n{"records":[1]} tail', '{"records":[{"status":"%s  "}]}' % ("y" * 64),
    ]
    rows = [(0, i, body) for i, body in enumerate(bodies)]
    messages(spark, [*rows, rows[0]]).write.parquet(f"{scratch}/diag_messages.parquet")
    aside = ingest.ingest_quarantine(spark, scratch, f"{scratch}/out").collect()
    assert Counter((r.seq_no, r.line_no, r.pos, r.reason) for r in aside) == Counter([
        (0, 0, 1, "width_level,width_status"), (0, 2, None, "invalid_json"), (1, 0, None, "no_records"),
        (1, 2, None, "no_records"), (1, 3, None, "no_records"), (1, 4, None, "invalid_json")])
    assert {r.content for r in aside if r.line_no == 2 and r.seq_no == 0} == {"not json"}
    landed = tables.read_landing(spark, f"{scratch}/out/landing")
    assert sorted(r[0] for r in landed.select(F.length(F.rtrim("status"))).collect()) == [2, 64]
    assert landed.select(schemas.LANDING_COLUMNS).where("id is null or ingest_utc is null").count() == 0

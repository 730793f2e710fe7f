"""The out-of-order adjustment against a brute-force running maximum."""

import datetime as dt
import random

from pyspark.sql import functions as F

from runlens.operators.ordering import adjust_out_of_order, partition_maxima

BASE = dt.datetime(2026, 3, 1)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "partition_id int, seq_no bigint, line_no int, pos int, event_time_utc timestamp_ntz")


def _brute(rows, carried=None):
    out, best = {}, dict(carried or {})
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        p, t = r[0], r[4]
        if t is not None:
            best[p] = max(best.get(p, t), t)
        adj = None if t is None else max(t, best[p] - dt.timedelta(seconds=10))
        out[r[:4]] = adj
    return out


def test_example_from_the_policy(spark):
    rows = [(0, i, 0, 0, BASE + dt.timedelta(seconds=s)) for i, s in enumerate([0, 30, 25, 5])]
    got = [r.adjusted_time for r in adjust_out_of_order(_frame(spark, rows)).orderBy("seq_no").collect()]
    assert [(t - BASE).seconds for t in got] == [0, 30, 25, 20]


def test_matches_brute_force_across_buckets_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for p in range(3):
        for s in range(400):
            t = None if rng.random() < 0.1 else BASE + dt.timedelta(seconds=rng.randint(0, 300))
            rows.append((p, s, 0, rng.randint(0, 1), t))
    rows = list({r[:4]: r for r in rows}.values())
    got = {(r.partition_id, r.seq_no, r.line_no, r.pos): r.adjusted_time
           for r in adjust_out_of_order(_frame(spark, rows), bucket_width=16).collect()}
    assert got == _brute(rows)


def test_carried_state_splits_equal_whole(spark):
    rows = [(0, i, 0, 0, BASE + dt.timedelta(seconds=s)) for i, s in enumerate([50, 10, 60, 20, 45, 70, 30])]
    first, second = _frame(spark, rows[:3]), _frame(spark, rows[3:])
    carried = partition_maxima(first)
    got = {r.seq_no: r.adjusted_time for r in adjust_out_of_order(second, carried=carried).collect()}
    whole = _brute(rows)
    assert all(got[i] == whole[(0, i, 0, 0)] for i in range(3, 7))
    assert carried.where(F.col("partition_id") == 0).first().max_time == BASE + dt.timedelta(seconds=60)

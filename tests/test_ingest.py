"""Message decoding, flattening, source labels, projection and landing ids."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from runlens.operators import ingest as ops
from runlens.operators.keys import with_dense_ids
from runlens.operators.normalize import unwrapped_payload
from runlens.plans.ingest import landing_rows
from runlens.sources.messages import read_messages
from tests.helpers import messages


def _env(*records):
    return json.dumps({"records": list(records)})


def test_read_messages_dedups_and_numbers_lines(spark):
    body = "  " + _env({"a": 1}) + "\r\n\n" + _env({"b": 2}) + "\r\n  \n"
    df = messages(spark, [(0, 1, body), (0, 1, body), (1, 1, "x")])
    got = sorted((r.partition_id, r.seq_no, r.line_no, r.value) for r in read_messages(df).collect())
    assert got == [(0, 1, 0, _env({"a": 1})), (0, 1, 2, _env({"b": 2})), (1, 1, 0, "x")]


def test_decode_envelopes_skips_malformed_lines(spark):
    # Made-up message bodies, some deliberately broken, for the test.
    lines = ["{}", '{"records":[]}', '{"records":null}', "not json", '{"records":[{"a":1},',
             '[{"records":[1]}]', '{"records":"x"}', '{"records":[{"a":1},2,"s",null]}']
    df = messages(spark, [(0, i, line) for i, line in enumerate(lines)])
    dec = ops.decode_envelopes(read_messages(df)).collect()
    got = {r.seq_no: (r.n_records, [json.loads(x) for x in r.records]) for r in dec}
    assert got == {1: (0, []), 7: (4, [{"a": 1}, 2, "s", None])}


def test_text_after_an_envelope_makes_the_line_malformed(spark):
    # Made-up lines for the test.
    lines = [_env({"a": 1}) + " trailing", _env({"a": 1}) + _env({"b": 2}), _env({"c": 3}) + "  "]
    df = messages(spark, [(0, i, line) for i, line in enumerate(lines)])
    assert [r.records for r in ops.decode_envelopes(read_messages(df)).collect()] == [['{"c":3}']]


def test_very_large_lines_and_payloads_are_read_whole(spark):
    letter = F.col("id").cast("string")  # from the row, or the optimizer would put the text into the plan
    record = F.concat(F.lit('{"a":"'), F.repeat(letter, 1_000_000), F.lit('"}'))
    line = F.concat(F.lit('{"records":['), F.array_join(F.array_repeat(record, 24), ","), F.lit("]}"))
    lines = spark.range(1).select(line.alias("value"))
    assert ops.decode_envelopes(lines, as_text=False).select("n_records").first()[0] == 24
    wrapped = F.concat(F.lit('"'), F.repeat(letter, 25_000_000), F.lit('"'))
    assert spark.range(1).select(F.length(unwrapped_payload(wrapped))).first()[0] == 25_000_000


def test_derive_source_cases(spark):
    # (record, expected source); made-up records for the test.
    cases = [
        ({"resourceProvider": "Acme.Direct", "operationName": "x/y"}, "Acme.Direct"),
        ({"resourceProvider": "", "operationName": "x/y"}, ""),
        ({"operationName": "Acme.Flow/runs/write"}, "Acme.Flow"),
        ({"operationName": "/x"}, ""),
        ({"operationName": "nightly_customer_refresh - Succeeded"}, "nightly_customer_refresh - Succeeded"),
        ({"resourceId": "/a/providers/Acme.Db/x"}, "Acme.Db"),
        ({"resourceId": "/a/PROVIDERS/Acme.Db"}, "Acme.Db"),
        ({"resourceId": "/a/b"}, "unknown"),
        ({"OperationName": "P.Q/w", "resourceProvider": None}, "P.Q"),
        ({"resourceProvider": {"x": 1}, "ResourceId": "/s/providers/R.S/t"}, "R.S"),
    ]
    body = "\n".join(_env(rec) for rec, _ in cases)
    recs = ops.records_from_messages(messages(spark, [(0, 0, body)]))
    got = {r.line_no: r.source for r in recs.select("line_no", ops.derive_source(F.col("record")).alias("source")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_project_raw_fields(spark):
    recs = [
        {"category": "ActivityRuns", "time": "2026-03-01T02:00:00.0005+02:00", "durationMs": 10,
         "status": "Succeeded", "level": "Informational"},
        {"Category": "PipelineRuns", "time": "bad", "durationMs": "12", "Status": "Failed "},
        {"category": {"x": 1}, "durationMs": 12.5},
        {"durationMs": "1.0"},
        5,
    ]
    body = _env(*recs)
    out = ops.project_raw(ops.records_from_messages(messages(spark, [(0, 0, body)]))).orderBy("pos").collect()
    assert [r.category for r in out] == ["ActivityRuns", "PipelineRuns", None, None, None]
    assert [r.duration_ms for r in out] == [10, 12, None, None, None]
    assert out[0].event_time_utc.isoformat() == "2026-03-01T00:00:00.001000"
    assert out[1].event_time_utc is None
    assert [r.status for r in out] == ["Succeeded", "Failed ", None, None, None]
    assert [r.source for r in out] == ["unknown"] * 5
    assert json.loads(out[0].payload_json) == recs[0]
    assert json.loads(out[4].payload_json) == 5


def test_dense_ids_match_brute_force_and_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("a"), ((F.col("id") * 7919) % 5000).alias("b"))
    want = df.withColumn("want", F.row_number().over(Window.orderBy("a", "b")) + 9)
    for parts in (1, 3, 11):
        got = with_dense_ids(df.repartition(parts), ["a", "b"], "id", 10)
        bad = got.join(want, ["a", "b"]).where(F.col("id") != F.col("want")).count()
        assert bad == 0 and got.count() == 5000


def test_landing_rows_ids_follow_message_order(spark):
    body0 = _env({"category": "A"}, {"category": "B"}) + "\n" + _env({"category": "C"})
    body1 = _env({"category": "D"})
    df = messages(spark, [(1, 0, body1), (0, 5, body0), (0, 5, body0)])
    rows = landing_rows(df, first_id=1, ingest_time="2026-04-01 00:00:00").orderBy("id").collect()
    assert [(r.id, r.category) for r in rows] == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]
    assert {str(r.ingest_utc) for r in rows} == {"2026-04-01 00:00:00"}


def test_hot_redelivered_message_lands_once(spark):
    # Made-up messages: one message redelivered 300 times (most of the input), spread
    # over many input partitions, among 40 ordinary messages with two records each.
    hot = (0, 100, _env({"operationName": "hot/op"}))
    rows = [hot] * 300 + [(p, s, _env({"operationName": f"m{p}{s}/a"}, {"operationName": f"m{p}{s}/b"}))
                          for p in (0, 1) for s in range(20)]
    df = messages(spark, rows).repartition(16)
    got = landing_rows(df, first_id=10, ingest_time="2024-01-01 00:00:00")
    ids = [(r.id, r.source) for r in got.orderBy("id").collect()]
    assert [i for i, _ in ids] == list(range(10, 10 + 81))
    want = [f"m{p}{s}" for p in (0, 1) for s in range(20) for _ in "ab"]
    want.insert(40, "hot")
    assert [src for _, src in ids] == want

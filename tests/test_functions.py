"""Column expressions: JSON lookups, time readings, second counts, strict integers."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from runlens.functions.json import (
    container_text,
    json_fragment,
    json_scalar,
    json_text,
    parse_json,
    strict_integer,
    string_value,
)
from runlens.functions.time import read_utc_millis, read_wall_time, whole_seconds_between


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_json_scalar_kinds(spark):
    doc = '{"s":"x","n":12,"f":1.5,"b":true,"z":null,"o":{"a":1},"a":[1],"e":""}'
    v = F.try_parse_json(F.col("x"))
    got = {k: _one(spark, json_scalar(v, f"$.{k}"), doc) for k in "snfbzoae"}
    assert got == {"s": "x", "n": "12", "f": "1.5", "b": "true", "z": None, "o": None,
                   "a": None, "e": ""}
    assert _one(spark, json_scalar(v, "$.missing"), doc) is None


def test_json_fragment_and_container_text(spark):
    doc = '{"o":{"a":1},"a":[1,2],"s":"{\\"a\\":1}","n":12}'
    v = F.try_parse_json(F.col("x"))
    assert _one(spark, json_fragment(v, "$.o"), doc) == '{"a":1}'
    assert _one(spark, json_fragment(v, "$.a"), doc) == "[1,2]"
    assert _one(spark, json_fragment(v, "$.s"), doc) is None
    assert _one(spark, json_fragment(v, "$.n"), doc) is None
    assert _one(spark, container_text(F.col("x")), '{"a":1}') == '{"a":1}'
    assert _one(spark, container_text(F.col("x")), "12") is None
    assert _one(spark, container_text(F.col("x")), "{broken") is None


def test_parse_json_takes_one_whole_document(spark):
    parsed = F.to_json(parse_json(F.col("x")))
    for text in ('{"a":1}', ' [1,2] ', '"x"', "null", "12"):
        assert _one(spark, parsed, text) == text.strip()
    # Deliberately broken documents, made up for the test.
    broken = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', "{'a':1}", "NaN", "[1", "", " "]
    for text in [*broken, None]:
        assert _one(spark, parsed, text) is None, text
    assert _one(spark, container_text(F.col("x")), '{"a":1} junk') is None


def test_numbers_sent_with_a_fraction_are_not_whole(spark):
    whole = strict_integer(json_scalar(parse_json(F.col("x")), "$.n"), "bigint")
    for sent, want in {"12": 12, '"12"': 12, "12.0": None, "1.5": None, "1e3": None, "null": None}.items():
        assert _one(spark, whole, f'{{"n":{sent}}}') == want, sent


def test_numbers_come_back_as_sent(spark):
    sent = ["1.50", "1e3", "-2.5E-07", "0.10", "12", "-7", "123456789012345678901234567890",
            "3.14159265358979323846264338327950288419716939937510", "1" * 60]
    # A string before the number holds what looks like numbers, escapes and quotes.
    docs = [(n, f'{{"s":"a\\\\\\" 1.50, [2.50","n":{n},"o":{{"x":[{n},"1.50",{n}]}}}}') for n in sent]
    v = parse_json(F.col("doc"))
    rows = spark.createDataFrame(docs, "n string, doc string").select(
        "n", json_scalar(v, "$.n"), json_scalar(v, "$.s"), json_fragment(v, "$.o"), json_text(parse_json(F.col("n"))))
    for n, scalar, text, fragment, alone in rows.collect():
        assert (scalar, text, alone) == (n, 'a\\" 1.50, [2.50', n)
        assert fragment == f'{{"x":[{n},"1.50",{n}]}}'
    # Not numbers in JSON; made up for the test.
    broken = [(f'{{"n":{n}}}',) for n in ("1.", "01.5", "1.5.5", "1e", "+1.5", ".5", "1.5x")]
    assert spark.createDataFrame(broken, "doc string").where(v.isNotNull()).count() == 0


def test_numbers_in_very_long_texts_come_back_as_sent(spark):
    doc = '{"s":"' + "ab\\n" * 500_000 + '","n":[' + "1.50," * 200_000 + "2.50]}"
    n = json_fragment(parse_json(F.col("x")), "$.n")
    assert _one(spark, F.sha2(n, 256), doc) == hashlib.sha256(doc[doc.index("[1.50"):-1].encode()).hexdigest()


def test_read_wall_time_cases(spark):
    cases = {
        "2026-03-05T17:15:33.0807360Z": dt.datetime(2026, 3, 5, 17, 15, 33, 80736),
        "2026-02-28T20:46:57.403900-04:00": dt.datetime(2026, 2, 28, 20, 46, 57, 403900),
        "2026-03-05 17:15:33": dt.datetime(2026, 3, 5, 17, 15, 33),
        "not-a-time": None,
        "": None,
        "2026-02-30T10:00:00": None,
        "2026": None,
        "2026-03-05": None,
    }
    for text, want in cases.items():
        assert _one(spark, read_wall_time(F.col("x")), text) == want, text
    year_one = _one(spark, read_wall_time(F.col("x")).cast("string"), "0001-01-01T00:00:00")
    assert year_one == "0001-01-01 00:00:00"


def test_read_utc_millis_applies_offset_and_rounds(spark):
    f = read_utc_millis(F.col("x"))
    assert _one(spark, f, "2026-03-05T17:15:33.0807360Z") == dt.datetime(2026, 3, 5, 17, 15, 33, 81000)
    assert _one(spark, f, "2026-02-28T20:46:57.403400-04:00") == dt.datetime(2026, 3, 1, 0, 46, 57, 403000)
    assert _one(spark, f, "2026-03-05T17:15:33") == dt.datetime(2026, 3, 5, 17, 15, 33)
    assert _one(spark, f, "junk") is None


def test_whole_seconds_between(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:00.9", "2024-01-01 10:01:00"),
         ("2024-01-01 10:00:00.1", "2024-01-01 10:00:00.9"),
         ("2024-01-01 10:00:05", "2024-01-01 10:00:00"),
         ("0001-01-01 00:00:00", "2024-01-01 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(whole_seconds_between(
        F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [60, 0, -5, None]


def test_strict_integer(spark):
    f = strict_integer(F.col("x"), "bigint")
    assert [_one(spark, f, t) for t in ["12", "-3", "+4", "12.5", "12.0", " 12", "1e3", "99999999999999999999"]] == [
        12, -3, 4, None, None, None, None, None]
    assert _one(spark, strict_integer(F.col("x"), "int"), "3000000000") is None


def test_string_value_reads_one_literal(spark):
    cases = {
        '"a\\u00e9 1.50"': "aé 1.50",
        ' "x" ': "x",
        '""': "",
        '"{\\"a\\": 1e3}"': '{"a": 1e3}',
        '"x" y': None,
        '"x", "y"': None,
        '"open': None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.v for r in df.select("t", string_value(F.col("t")).alias("v")).collect()} == cases

"""Records restored from exported logs, against a comparison by parsed value."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.json import canonical_json, parse_json
from runlens.operators import recovery
from tests.helpers import landing


def _value(text):
    """A JSON value that compares by content: exact numbers, members in any order."""
    def freeze(v):
        if isinstance(v, dict):
            return "object", frozenset((k, freeze(x)) for k, x in v.items())
        if isinstance(v, list):
            return "array", tuple(map(freeze, v))
        return type(v).__name__, v
    return freeze(json.loads(text, parse_int=Decimal, parse_float=Decimal))


def test_equal_json_has_one_canonical_text(spark):
    numbers = ["0", "-0", "0.0", "1", "1.0", "10e-1", "0.1e1", "1000", "1e3", "1.50", "15e-1", "-15E-1", "1e17", "1e18",
               "1" + "0" * 17, "1" + "0" * 18, "1" + "0" * 30, "1e30", "12345678901234567890.5", "12345678901234567890.50", "1e-400"]
    texts = [f'{{"n":{n}}}' for n in numbers] + [
        '{"b":1,"a":[1,2]}', '{ "a" : [1, 2.0], "b" : 1e0 }', '{"a":[2,1],"b":1}', '{"A":[1,2],"b":1}', '{"a":[1,2],"b":1,"c":null}',
        '{"s":"\\u00e9/"}', '{"s":"é\\/"}', '{"s":"1.50"}', '{"s":1.5}', '{"s":"E"}', '{"s":"e"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", canonical_json(parse_json("t")).alias("c")).collect()
    for a in rows:
        for b in rows:
            assert (a.c == b.c) == (_value(a.t) == _value(b.t)), (a, b)


def test_missing_records_of_odd_logs(spark):
    # Made-up records, some deliberately broken, for the test.
    logs = [("b", '{"Category":"X","Status":1.50}'), ("a", '{"Status":15e-1, "Category":"X"}'), ("c", '{"Category":"landed"}'),
            ("d", "[1]"), ("e", "{broken"), ("f", '{"Category":"wrapped"}'), ("g", "{}"), ("h", '{"Category":"Landed"}')]
    exported = spark.createDataFrame([(i, "PipelineRunLog", None, r) for i, r in logs], schemas.WORKSPACE_LOGS)
    landed = landing(spark, [(1, None, '{ "Category" : "landed" }'), (2, None, json.dumps('{"Category":"wrapped"}')), (3, None, "{broken")])
    got = {r.item_id: (r.category, r.status, r.payload_json) for r in recovery.missing_records(exported, landed).collect()}
    assert got == {"a": ("X", "15e-1", logs[1][1]), "g": (None, None, "{}"), "h": ("Landed", None, logs[7][1])}
    assert recovery.missing_records(exported, landed.where(F.lit(False))).count() == 5
    assert recovery.missing_records(exported.where(F.lit(False)), landed).count() == 0

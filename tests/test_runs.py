"""Run reports on made-up events, against plain Python where a rule is easy to get wrong."""

import datetime as dt
import json
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from runlens.operators import inventory, normalize
from runlens.plans import common
from tests.helpers import landing

T0 = dt.datetime(2026, 3, 1)


def _events(spark, rows):
    """Made-up events: dicts of the columns that matter; others are NULL."""
    fields = normalize.events_normalized(landing(spark, [])).schema.fields
    schema = StructType([StructField(f.name, f.dataType) for f in fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schema)


def _walk(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    if isinstance(value, dict):
        for name, v in value.items():
            yield from _walk(v, path + "/" + name.replace("~", "~0").replace("/", "~1"))
    elif isinstance(value, list):
        for v in value:
            yield from _walk(v, path + "/*")


def _inventory_by_walking(payloads):
    want = Counter()
    for category, text in payloads:
        try:
            value = json.loads(text)
            value = json.loads(value) if isinstance(value, str) else value
            found = set(_walk(value))
        except (ValueError, TypeError):
            found = {("", "invalid")}
        want.update((category and category.rstrip(" ").lower(), *f) for f in found)
    return want


def test_payload_inventory_of_odd_documents(spark):
    # Made-up payloads, some deliberately broken, for the test.
    deep = "1"
    for i in range(60):
        deep = f'{{"d{i % 3}":[{deep},"["]}}'
    texts = ["null", "[]", "{}", "12.50", '"text"', json.dumps('{"a":{"":1}}'), "", " ", "{", '{"a":1} x', deep,
             '{"a/b":{"~":[true,null,{"x":1e3},{"x":"1"}]},"A":1,"a":12345678901234567890123456789012345678901}']
    rows = [(i, ["Cat ", "cat", None][i % 3], t) for i, t in enumerate(texts)]
    got = {(r.category, r.path, r.type): r.records for r in inventory.payload_inventory(landing(spark, rows)).collect()}
    # A payload that is JSON text is opened once; "text" inside is no document.
    assert got == _inventory_by_walking([(c, t) for _, c, t in rows])


def test_payload_inventory_equals_a_walk_over_all_payloads(spark, data_root):
    raw = common.raw(common.start(spark), f"{data_root}/sf0.001")
    got = {(r.category, r.path, r.type): r.records for r in inventory.payload_inventory(raw).collect()}
    assert got == _inventory_by_walking([tuple(r) for r in raw.select("category", "payload_json").collect()])
    assert inventory.payload_inventory(raw.where(F.lit(False))).count() == 0

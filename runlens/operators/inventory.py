"""Inventory of the fields that JSON payloads hold.

Every document is walked level by level inside its own row: the values of one level hand
their members to the next until none is left, so documents may nest as deep as they like
and no value is ever shuffled. Only the distinct (path, type) pairs of a document leave the
row, and their counts combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.json import NUMBER_MARK, parsed_column
from runlens.functions.text import fold
from runlens.operators.normalize import unwrapped_payload

INVALID = "invalid"

_NODES = "array<struct<path:string,v:variant>>"
# First letters of VARIANT's type names of scalars; every other one is a number or a time,
# and JSON text gives no times.
_SCALARS = {"S": "string", "B": "boolean", "V": "null"}


def _members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _pointer_name(name: Column) -> Column:
    """A member name as a JSON Pointer writes it."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _children(node: Column) -> Column:
    """The values directly inside a node, each with its path; none for a scalar."""
    named = F.transform(F.map_entries(_members(node["v"])), lambda e: F.struct(
        F.concat(node["path"], F.lit("/"), _pointer_name(e["key"])).alias("path"), e["value"].alias("v")))
    listed = F.transform(_elements(node["v"]), lambda e: F.struct(
        F.concat(node["path"], F.lit("/*")).alias("path"), e.alias("v")))
    return F.coalesce(named, listed, F.array().cast(_NODES))


def _type_and_path(node: Column) -> Column:
    """``<type> <path>`` of a node as one text, which deduplicates by hash."""
    v = node["v"]
    # A BIGINT and a BOOLEAN begin alike.
    name = F.schema_of_variant(v)
    marked = F.try_variant_get(v, "$", "string").startswith(NUMBER_MARK)
    scalar = F.when(name.startswith("BI") | marked, F.lit("number"))
    for letter, kind in _SCALARS.items():
        scalar = scalar.when(name.startswith(letter), F.lit(kind))
    kind = (
        F.when(v.isNull(), F.lit("null"))
        .when(_members(v).isNotNull(), F.lit("object"))
        .when(_elements(v).isNotNull(), F.lit("array"))
        .otherwise(scalar.otherwise(F.lit("number")))
    )
    return F.concat(kind, F.lit(" "), node["path"])


def document_fields(text: Column, v: Column) -> Column:
    """Distinct ``<type> <path>`` texts of every value in the document ``v`` parsed from ``text``.

    A document has no more levels than opening brackets, so their number bounds the walk.
    """
    levels = F.length(text) - F.length(F.translate(text, "[{", "")) + 1
    start = F.struct(
        F.array(F.struct(F.lit("").alias("path"), v.alias("v"))).cast(_NODES).alias("level"),
        F.array().cast("array<string>").alias("found"),
    )

    def next_level(state: Column, _: Column) -> Column:
        here = F.array_distinct(F.transform(state["level"], _type_and_path))
        deeper = F.struct(
            F.flatten(F.transform(state["level"], _children)).alias("level"),
            F.array_union(state["found"], here).alias("found"),
        )
        return F.when(F.size(state["level"]) == 0, state).otherwise(deeper)

    return F.reduce(F.sequence(F.lit(1), levels), start, next_level, lambda state: state["found"])


def payload_inventory(raw: DataFrame) -> DataFrame:
    """One row per (category, path, type) that the landing payloads hold: the landing rows with
    such a value and the first and last time one landed.

    ``path`` is a JSON Pointer with ``*`` for every array index. Categories compare folded;
    NULL is one of its own. A payload that is NULL or no valid JSON counts as ``invalid`` at
    the root. An empty landing table gives an empty inventory.
    """
    rows = raw.select(fold("category").alias("category"), "ingest_utc",
                      unwrapped_payload(F.col("payload_json")).alias("text"))
    parsed = parsed_column(rows, F.col("text"), "_v")
    fields = F.when(F.col("_v").isNull(), F.array(F.lit(INVALID + " "))).otherwise(
        document_fields(F.col("text"), F.col("_v")))
    counted = parsed.select("category", "ingest_utc", F.explode(fields).alias("field")).groupBy(
        "category", "field"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ingest_utc").alias("first_landed"),
        F.max("ingest_utc").alias("last_landed"),
    )
    space = F.instr("field", " ")
    return counted.select(
        "category", F.substring(F.col("field"), space + 1, F.length("field")).alias("path"),
        F.substring(F.col("field"), F.lit(1), space - 1).alias("type"), "records", "first_landed", "last_landed",
    )

"""Builders for small landing tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from runlens import schemas

INGEST = dt.datetime(2024, 1, 1, 10, 1, 0)


def landing(spark, rows):
    """rows: (id, category, payload dict or text[, raw status]) -> landing DataFrame."""
    out = []
    for r in rows:
        rid, category, payload = r[0], r[1], r[2]
        status = r[3] if len(r) > 3 else None
        text = payload if isinstance(payload, str) else json.dumps(payload)
        out.append((rid, INGEST, "adf", category, None, None, None, None, status, None, text))
    return spark.createDataFrame(out, schemas.LANDING)


def messages(spark, rows):
    """rows: (partition_id, seq_no, body) -> message DataFrame."""
    enq = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, s, enq, b) for p, s, b in rows], schemas.MESSAGES)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def same_rows(a, b):
    """Equal as multisets of rows (column order taken from ``a``)."""
    b = b.select(a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

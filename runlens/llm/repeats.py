"""Removal of long passages that an earlier document already has.

A passage of at least ``WINDOW`` words that also stands in a document with a smaller doc_id
goes; everything else stays. The search runs on anchors of half a window:

1. The index: the non-overlapping blocks of ``ANCHOR`` words of every text. Any window of
   ``2 * ANCHOR`` words holds a whole block, wherever it starts.
2. The probes: the ``ANCHOR`` words from every position of every text are looked up in it.
3. Hits are extended: around a hit, every whole window is compared with those of the other
   documents, and overlapping windows that repeat add up to maximal exact repeats.

Texts are dealt to groups of equal size once, whatever their ids; only rows that are equal in
every column stay together. A group sends its probes, and later its
windows, as sorted sets of hashes, split by hash range; each range answers with the part of
the set that matters. A passage that fills a third of the corpus is thus one hash a group, and
no pair of documents is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W

ANCHOR = 25
WINDOW = 2 * ANCHOR
GROUP_BYTES = 16 << 20  # text in a group, at least
# Bytes of text for each set that travels. Every group sends one to every hash range, and there
# are as many ranges as groups. So groups grow with the square root of the corpus (128 MB at
# 1 TB), which keeps the number of sets in proportion to it.
SET_BYTES = 16 << 10

_SETS = "part int, owner int, kind int, size int, data binary"


def _shrink(ascending: np.ndarray) -> bytes:
    """Sorted 64-bit values as compressed differences, byte plane by byte plane."""
    steps = np.diff(ascending, prepend=np.uint64(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _restore(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel(), dtype=np.uint64)


def _plain(values: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unplain(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def _ranges(ascending: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal hash ranges begins in a sorted array, with the end."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(ascending, edges), [len(ascending)]])


def _table(rows: list[tuple]) -> pa.Table:
    names = ["part", "owner", "kind", "size", "data"]
    kinds = [pa.int32()] * 4 + [pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _first_of(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ascending[1:] != ascending[:-1])[: len(ascending)])


def _is_in(values: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted set, and where."""
    if not len(ascending):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values, at


class _Words:
    """Word hashes of a group's texts, with the documents in ascending order of their ids."""

    def __init__(self, table: pa.Table, text: str, key: str):
        self.keys = table[key].combine_chunks()
        self.texts = table[text].combine_chunks()
        hashes, counts = [], [np.zeros(1, np.int64)]
        for part in W.pieces(self.texts):
            raw, at = W.utf8(part)
            starts, ends, word_at = W.word_spans(raw, at)
            hashes.append(W.word_hashes(raw, starts, ends))
            counts.append(np.diff(word_at))
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.at = np.cumsum(np.concatenate(counts))
        # A document without an id counts as the last one: nothing is removed for its sake.
        last = np.iinfo(np.int64).max
        self.ids = self.keys.fill_null(last).to_numpy().astype(np.int64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and document id of every window."""
        hashes, where = W.window_hashes(self.hashes, self.at, size)
        return hashes, where, self.ids[np.searchsorted(self.at, where, "right") - 1]


INDEX, PROBES, REPEATED, FIRST, LAST = range(5)


def _anchor_sets(group: _Words, owner: int, parts: int) -> Iterator[tuple]:
    """The group's blocks, and its probes with the lowest bit set if two documents have them."""
    hashes, where, ids = group.windows(ANCHOR)
    low = np.uint64(1)
    begin = group.at[np.searchsorted(group.at, where, "right") - 1]
    index = np.unique(hashes[(where - begin) % ANCHOR == 0] & ~low)
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order] & ~low, ids[order]
    first = _first_of(hashes)
    several = np.maximum.reduceat(ids, first) > np.minimum.reduceat(ids, first) if len(ids) else np.empty(0, bool)
    probes = hashes[first] | several
    for kind, found in ((INDEX, index), (PROBES, probes)):
        at = _ranges(found, parts)
        for k in range(parts):
            if at[k + 1] > at[k]:
                yield k, owner, kind, int(at[k + 1] - at[k]), _shrink(found[at[k] : at[k + 1]])


def _shared_anchors(sets: pa.Table) -> Iterator[tuple]:
    """For each group, those of its probes that are indexed and stand in several documents."""
    rows = sets.to_pylist()
    low = np.uint64(1)
    index = [_restore(r["data"], r["size"]) for r in rows if r["kind"] == INDEX]
    probes = [(r["owner"], _restore(r["data"], r["size"])) for r in rows if r["kind"] == PROBES]
    if not index or not probes:
        return
    index = np.unique(np.concatenate(index))
    every = np.sort(np.concatenate([p for _, p in probes]))
    first = _first_of(every & ~low)
    times = np.diff(np.append(first, len(every)))
    value = every[first] & ~low
    several = (times > 1) | (every[np.append(first[1:], len(every)) - 1] & low).astype(bool)
    shared = value[several & _is_in(value, index)[0]]
    for owner, own in probes:
        found = own[_is_in(own & ~low, shared)[0]] & ~low
        if len(found):
            yield rows[0]["part"], owner, REPEATED, len(found), _shrink(found)


def _joined(answers: pa.Table, kind: int, restore=_restore) -> np.ndarray:
    rows = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    return np.concatenate([restore(r["data"], r["size"]) for r in rows] or [np.empty(0, np.uint64)])


def _window_sets(group: _Words, answers: pa.Table, owner: int, parts: int) -> Iterator[tuple]:
    """The whole windows around shared anchors, with the first and last document of each."""
    anchors = _joined(answers, REPEATED)
    hashes, where, _ = group.windows(ANCHOR)
    hit = np.zeros(len(group.hashes) + 1, np.int64)
    hit[where[_is_in(hashes & ~np.uint64(1), anchors)[0]] + 1] = 1
    hits = np.cumsum(hit)
    hashes, where, ids = group.windows(WINDOW)
    near = hits[where + ANCHOR + 1] > hits[where]
    hashes, ids = hashes[near], ids[near]
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    if not len(ids):
        return
    first = _first_of(hashes)
    least, most = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
    found, at = hashes[first], _ranges(hashes[first], parts)
    for k in range(parts):
        i, j = at[k], at[k + 1]
        if j > i:
            yield k, owner, REPEATED, int(j - i), _shrink(found[i:j])
            yield k, owner, FIRST, int(j - i), _plain(least[i:j])
            yield k, owner, LAST, int(j - i), _plain(most[i:j] - least[i:j])


def _first_documents(sets: pa.Table) -> Iterator[tuple]:
    """For each group, its windows that an earlier document has, with the first such one."""
    own: dict[int, dict] = {}
    for r in sets.to_pylist():
        own.setdefault(r["owner"], {})[r["kind"]] = (_restore if r["kind"] == REPEATED else _unplain)(r["data"], r["size"])
    if not own:
        return
    every = np.concatenate([g[REPEATED] for g in own.values()])
    order = np.argsort(every, kind="stable")
    value = every[order]
    at = _first_of(value)
    least = np.minimum.reduceat(np.concatenate([g[FIRST] for g in own.values()])[order], at)
    value = value[at]
    part = sets["part"][0].as_py()
    for owner, g in own.items():
        first = least[_is_in(g[REPEATED], value)[1]]
        later = g[FIRST] + g[LAST] > first
        if later.any():
            yield part, owner, REPEATED, int(later.sum()), _shrink(g[REPEATED][later])
            yield part, owner, FIRST, int(later.sum()), _plain(first[later])


def _without_repeats(group: _Words, answers: pa.Table) -> tuple[list[str | None], np.ndarray]:
    """The texts without the words of repeated windows, and how many words each one lost."""
    known, first = _joined(answers, REPEATED), _joined(answers, FIRST, _unplain)
    hashes, where, ids = group.windows(WINDOW)
    found, at = _is_in(hashes, known)
    if len(first):
        found &= ids > first[at]
    gone = W.covered(len(group.hashes), where[found], WINDOW)
    lost = W.per_text(gone, group.at)
    texts = group.texts.to_pylist()
    for k in np.flatnonzero(lost):
        words, keep = texts[k].encode().split(), ~gone[group.at[k] : group.at[k + 1]]
        texts[k] = b" ".join(w for w, kept in zip(words, keep, strict=True) if kept).decode()
    return texts, lost


def group_count(corpus_bytes: int) -> int:
    """Groups that a corpus is dealt to; their square is the number of sets that travel."""
    return max(1, -(-corpus_bytes // max(GROUP_BYTES, isqrt(corpus_bytes * SET_BYTES))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of repeated passages, with two more columns: ``n_words`` of
    the input text and ``n_removed``. Windows are judged on the input.

    A text that loses words has its remaining ones joined by single spaces; others stay as they
    are. NULL, empty and short texts have nothing to lose. Rows that share a doc_id never cost
    each other words; rows without a doc_id count as later than all others. An empty table
    gives an empty one. Columns may have any names but those added and ``_group``.
    Two different windows are taken for equal with a chance of 2**-64.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # a single sum
    parts = group_count(size)
    # By the whole row, not the id alone: rows without an id, or with the same one, are spread too.
    plain = (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)
    row = [F.col(f"`{f.name}`") for f in docs.schema if isinstance(f.dataType, plain)]
    groups = docs.withColumn("_group", F.pmod(F.xxhash64(*row), F.lit(parts)).cast("int"))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def anchors(table: pa.Table) -> pa.Table:
        return _table(list(_anchor_sets(_Words(table, "text", "doc_id"), table["_group"][0].as_py(), parts)))

    def shared(table: pa.Table) -> pa.Table:
        return _table(list(_shared_anchors(table)))

    def windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _table([])
        group = _Words(table, "text", "doc_id")
        return _table(list(_window_sets(group, answers, table["_group"][0].as_py(), parts)))

    def firsts(table: pa.Table) -> pa.Table:
        return _table(list(_first_documents(table)))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Words(table, "text", "doc_id")
        texts, lost = _without_repeats(group, answers)
        out = table.drop_columns(["_group"])
        at = out.schema.get_field_index("text")
        out = out.set_column(at, out.schema.field(at), pa.array(texts, out.schema.field(at).type))
        return out.append_column("n_words", pa.array(np.diff(group.at))).append_column("n_removed", pa.array(lost))

    by_group = groups.groupBy("_group")
    hits = by_group.applyInArrow(anchors, _SETS).groupBy("part").applyInArrow(shared, _SETS)
    near = by_group.cogroup(hits.groupBy("owner")).applyInArrow(windows, _SETS)
    earlier = near.groupBy("part").applyInArrow(firsts, _SETS)
    return by_group.cogroup(earlier.groupBy("owner")).applyInArrow(clean, schema)

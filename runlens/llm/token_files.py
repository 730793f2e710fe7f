"""A compact table of token ids: canonical Huffman codes of limited length.

Frequent ids get short codes. Global counts of all ids give the optimal code lengths under a
limit (package-merge); codes are canonical, so the lengths alone restore the code. Every
document is a block of its own: its codes follow each other bit by bit, and the bit offset of
every ``MARK``-th id is kept, so that a reader can start at any mark. Decoding looks up the
next ``limit`` bits in one table that gives the id and its length, for all marks at once.

A folder written by ``write_tokens`` holds ``code`` (id, length) and ``blocks`` in ascending
document order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.words import bounded, utf8

MARK = 512  # ids between two bit offsets
LIMIT = 20  # longest code; the decoding table has 2**LIMIT rows at most

CODED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("marks", T.ArrayType(T.LongType())),
        T.StructField("bits", T.BinaryType()),
    ]
)

CODED_ARROW = pa.struct([("n_tokens", pa.int64()), ("marks", pa.list_(pa.int64())), ("bits", pa.binary())])


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Code length of each symbol (0: never occurs) minimising the coded size under ``limit``."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 2**limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))
        pairs = items[order][: len(items) // 2 * 2]
        packages = pairs[0::2] + pairs[1::2]
    take = 2 * len(used) - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        out[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: shorter codes first, equal lengths in symbol order."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=0))
    ends = np.cumsum(1 << (top - lengths[order]))  # left-aligned in ``top`` bits
    codes[order] = (ends - (1 << (top - lengths[order]))) >> (top - lengths[order])
    return codes


def pack(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
    """Code rows of ids; ``at`` has where each row begins. Gives the bytes of all rows, where
    each row's begin, and each id's bit offset within its row."""
    size = lengths[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    row_bits = ends[at[1:]] - ends[at[:-1]]
    row_bytes = np.concatenate([[0], np.cumsum((row_bits + 7) // 8)])
    inside = ends[:-1] - np.repeat(ends[at[:-1]], np.diff(at))
    bit = inside + np.repeat(row_bytes[:-1] * 8, np.diff(at))
    word, room = bit >> 5, 64 - (bit & 31) - size  # a code of up to 32 bits fits two 32-bit words
    value = codes[ids] << room.astype(np.uint64)
    out = np.zeros((int(row_bytes[-1]) + 11) // 4 + 1, np.uint32)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        merged = np.bitwise_or.reduceat(value, first)  # codes that begin in the same word
        out[word[first]] |= (merged >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= (merged & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes()[: int(row_bytes[-1])], row_bytes, inside


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length by the next ``top`` bits, and ``top``, the longest length."""
    top = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (top - lengths[order])
    ids = np.zeros(1 << top, np.int32)
    sizes = np.ones(1 << top, np.int64)
    ids[: repeats.sum()] = np.repeat(order, repeats)
    sizes[: repeats.sum()] = np.repeat(lengths[order], repeats)
    return ids, sizes, top


def unpack(raw: np.ndarray, first_bit: np.ndarray, n_ids: np.ndarray, table) -> np.ndarray:
    """Decode ``n_ids[k]`` ids from bit ``first_bit[k]`` on for every mark k, side by side."""
    ids, sizes, top = table
    raw = np.concatenate([raw, np.zeros(8, np.uint8)])
    four = np.lib.stride_tricks.sliding_window_view(raw, 4)
    at = np.concatenate([[0], np.cumsum(n_ids)])
    out = np.empty(int(at[-1]), np.int32)
    order = np.argsort(-n_ids, kind="stable")  # marks with ids left are always the first ones
    bit, left, place = first_bit[order].astype(np.int64), n_ids[order], at[:-1][order]
    for step in range(int(n_ids.max(initial=0))):
        live = int(np.searchsorted(-left, -step, "left"))
        bit, place = bit[:live], place[:live]
        word = np.ascontiguousarray(four[bit >> 3]).view(">u4").ravel().astype(np.int64)
        key = (word >> (32 - top - (bit & 7))) & ((1 << top) - 1)
        out[place + step] = ids[key]
        bit = bit + sizes[key]
    return out


def count_ids(table: DataFrame, ids: str, n_ids: int) -> np.ndarray:
    """How often each id occurs in all rows; at most ``n_ids`` sums reach the driver."""

    def count(batches):
        total = np.zeros(n_ids, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_ids)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    sums = table.select(ids).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    out = np.zeros(n_ids, np.int64)
    for row in sums.collect():
        out[row.id] = row.n
    return out


def coded(spark: SparkSession, ids: Column | str, lengths: np.ndarray) -> Column:
    """The block of a document's ids."""
    shared = spark.sparkContext.broadcast(lengths)

    @F.arrow_udf(CODED)
    def blocks(lists: pa.Array) -> pa.Array:
        lengths = shared.value
        codes = canonical_codes(lengths)
        out = []
        lists = pc.fill_null(lists, [])
        for i, j in bounded(lists.offsets.to_numpy(), 1_000_000):
            part = lists.slice(i, j - i)
            at = part.offsets.to_numpy().astype(np.int64)
            flat = part.values.to_numpy()[at[0] : at[-1]]
            at = at - at[0]
            data, row_at, inside = pack(flat, at, lengths, codes)
            n = np.diff(at)
            marks = -(-n // MARK)
            mark_at = np.concatenate([[0], np.cumsum(marks)])
            where = np.repeat(at[:-1], marks) + MARK * (np.arange(mark_at[-1]) - np.repeat(mark_at[:-1], marks))
            bits = pa.BinaryArray.from_buffers(
                pa.binary(), len(n), [None, pa.py_buffer(row_at.astype(np.int32)), pa.py_buffer(data)]
            )
            offsets = pa.ListArray.from_arrays(pa.array(mark_at, pa.int32()), pa.array(inside[where]))
            out.append(pa.StructArray.from_arrays([pa.array(n, pa.int64()), offsets, bits], CODED.names))
        return pa.concat_arrays(out) if out else pa.array([], CODED_ARROW)

    return blocks(ids)


def write_tokens(table: DataFrame, path: str, ids: str = "ids", n_ids: int = 1 << 16) -> None:
    """Write rows of (doc_id, ids) as a token folder, in ascending order of doc_id.

    ``table`` is read twice, so pass a stored one. NULL ids and empty arrays are documents
    without tokens; a NULL doc_id comes first; rows that share a doc_id are all kept, ordered
    by their content. An empty table gives an empty folder.
    """
    spark = table.sparkSession
    lengths = code_lengths(count_ids(table, ids, n_ids))
    seen = np.flatnonzero(lengths)
    code = [(int(i), int(lengths[i])) for i in seen]
    spark.createDataFrame(code, "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    blocks = table.select("doc_id", coded(spark, ids, lengths).alias("b")).select(_range_of(table).alias("part"), "doc_id", "b.*")
    placed = T.StructType([*blocks.schema, T.StructField("before", T.LongType())])
    (
        blocks.repartition("part")
        .sortWithinPartitions("part", "doc_id", "n_tokens", "bits")
        .mapInArrow(_with_running_total, placed)
        .write.option("compression", "none")
        .partitionBy("part")
        .parquet(f"{path}/blocks")
    )


def _range_of(table: DataFrame) -> Column:
    """Number of the doc_id range that a row belongs to; ranges ascend and hold about as many
    documents each. The bounds come from the ids alone."""
    n = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bounds = sorted(set(table.where("doc_id is not null").approxQuantile("doc_id", [k / n for k in range(1, n)], 0.1 / n)))
    above = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<int>")
    return F.coalesce(F.size(F.filter(above, lambda b: b <= F.col("doc_id"))), F.lit(0))


def _with_running_total(batches):
    """Add the ids that stand before each document in its partition."""
    before = 0
    for batch in batches:
        n = batch.column("n_tokens").to_numpy()
        start = before + np.cumsum(n) - n
        before += int(n.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(start, pa.int64())], [*batch.schema.names, "before"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers in one binary value."""
    lengths = np.zeros(1 << 16, np.int64)
    for row in spark.read.schema("id int, length int").parquet(f"{path}/code").collect():  # as many rows as the vocabulary
        if row.id >= len(lengths):
            lengths = np.concatenate([lengths, np.zeros(row.id + 1 - len(lengths), np.int64)])
        lengths[row.id] = row.length
    shared = spark.sparkContext.broadcast(lengths)

    @F.arrow_udf(T.BinaryType())
    def ids_of(n_tokens: pa.Array, marks: pa.Array, bits: pa.Array) -> pa.Array:
        table = decoding_table(shared.value)
        out = []
        for i, j in bounded(np.concatenate([[0], np.cumsum(n_tokens.to_numpy())]), 4_000_000):
            n = n_tokens.slice(i, j - i).to_numpy()
            raw, at = utf8(bits.slice(i, j - i))
            per_row = -(-n // MARK)
            last = np.cumsum(per_row)
            size = np.full(int(per_row.sum()), MARK, np.int64)
            size[last[n > 0] - 1] = (n[n > 0] - 1) % MARK + 1
            first = marks.slice(i, j - i).flatten().to_numpy() + np.repeat(at[:-1] * 8, per_row)
            ids = unpack(raw, first, size, table)
            offsets = np.concatenate([[0], np.cumsum(n)]) * 4
            data = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            out.append(pa.BinaryArray.from_buffers(pa.binary(), len(n), data))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    columns = "doc_id bigint, n_tokens bigint, marks array<bigint>, bits binary, before bigint, part int"
    blocks = spark.read.schema(columns).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"), F.min("before").alias("low"))  # a row for each range
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", (F.coalesce(earlier, F.lit(0)) - F.col("low")).alias("shift"))
    return blocks.join(F.broadcast(parts), "part").select(
        "doc_id",
        (F.col("before") + F.col("shift")).alias("start"),
        "n_tokens",
        ids_of("n_tokens", "marks", "bits").alias("ids"),
    )

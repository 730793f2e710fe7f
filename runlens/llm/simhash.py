"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

Texts whose fingerprints differ in few bits are near-duplicates. For a radius r the 64 bit
positions are dealt to the 2**(r+1) - 1 nonzero vectors of r + 1 bits, and there is a table
for each such vector v: it keeps the positions whose vector has an odd product with v. Any r
positions span less than the whole space, so some v is orthogonal to all of them: the table
of v ignores exactly those positions. Hence every pair within the radius meets in a table,
without exception.

Texts with equal fingerprints are one node. A bucket with many fingerprints is not compared
pair by pair: its members are dealt again by more bits (see ``_finer``), until at most a few
hundred different fingerprints can share a bucket.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W
from runlens.llm.components import components
from runlens.llm.storage import stored

BITS = 64
CROWDED = 32  # fingerprints in a bucket beyond which it is dealt again
SEED = 42


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    hashes: list[int] = []
    sizes = []
    for text in pc.fill_null(texts, "").cast(pa.binary()).to_pylist():
        words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
        if len(words) > shingle:
            parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        else:
            parts = [b" ".join(words)] if words else []
        known = len(hashes)
        hashes.extend(map(xxhash.xxh64_intdigest, parts, repeat(SEED)))
        sizes.append(len(hashes) - known)
    size = np.array(sizes, np.int64)
    out = np.zeros((len(size), BITS), bool)
    if hashes:
        full = np.flatnonzero(size)
        first = (np.cumsum(size) - size)[full]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        out[full] = 2 * np.add.reduceat(bits, first, axis=0, dtype=np.int32) > size[full, None]
    return np.packbits(out, axis=1).view(">i8").ravel().astype(np.int64)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles (repeats count): a bit is set if it is set in
    over half of their hashes. Fewer words than a shingle make one shingle; a text without
    words, empty or NULL, has fingerprint 0."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle) for part in W.pieces(texts, 2 << 20)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return simhash(text)


def _signed(positions) -> int:
    value = sum(1 << i for i in positions)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[list[int]]:
    """For each table, the bit positions that it keeps."""
    vectors = (1 << (radius + 1)) - 1
    odd = lambda a, b: (a & b).bit_count() % 2 == 1
    return [[i for i in range(BITS) if odd(i % vectors + 1, v)] for v in range(1, vectors + 1)]


def _finer(kept: list[int], radius: int) -> list[int]:
    """Masks that keep still more bits: the ignored positions are dealt to groups and each
    ``radius`` groups are ignored in turn, so a pair within the radius still meets. Under nine
    positions stay ignored for a radius of 2, so at most 2**8 fingerprints share a bucket."""
    free = [i for i in range(BITS) if i not in kept]
    n = 3 * radius + 1
    groups = [free[k::n] for k in range(n)]
    return [_signed(set(range(BITS)) - {i for g in out for i in g}) for out in combinations(groups, radius)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints (column ``f``, distinct) within the radius."""
    tables = covering_masks(radius)
    keys = [F.struct(F.lit(t).alias("t"), F.col("f").bitwiseAND(_signed(k)).alias("k")) for t, k in enumerate(tables)]
    keyed = prints.select("f", F.explode(F.array(*keys)).alias("key")).select("f", "key.*")
    sizes = keyed.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["t", "k"]), "buckets")

    def pairs(buckets: DataFrame) -> DataFrame:
        a, b = buckets.withColumnRenamed("f", "a"), buckets.withColumnRenamed("f", "b")
        close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
        same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in buckets.columns if c != "f"]
        return a.alias("l").join(b.alias("r"), [*same, F.col("a") > F.col("b"), close]).select("a", "b")

    finer = F.array(*[F.array(*map(F.lit, _finer(k, radius))) for k in tables])
    crowded = shared.where(F.col("n") > CROWDED).select("f", F.posexplode(finer[F.col("t")]).alias("p", "mask"), "t")
    again = crowded.select("f", "t", "p", F.col("f").bitwiseAND(F.col("mask")).alias("k"))
    few = shared.where(F.col("n") <= CROWDED).select("f", "t", "k")
    return pairs(few).unionByName(pairs(again)).distinct()


def _groups(rows: DataFrame, first: Column, radius: int) -> tuple[DataFrame, DataFrame]:
    """(f, component) of every fingerprint of ``rows``, and (component, first) with the smallest
    value of ``first`` in each component."""
    prints = rows.groupBy(F.col("fingerprint").alias("f")).agg(F.min(first).alias("first"))
    member = components(near_links(prints.select("f"), radius))
    named = prints.join(member, prints.f == member.node, "left").select(
        "f", "first", F.coalesce("component", "f").alias("component")
    )
    return named.select("f", "component"), named.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every document: the smallest doc_id
    that links of at most ``radius`` differing bits reach, itself included.

    NULL, empty and wordless texts have fingerprint 0 and link like any other. Repeated rows
    appear as often as they come. Rows with a NULL doc_id belong to their component but never
    name it; a component of such rows alone has a NULL id. An empty table gives an empty one,
    and further columns are left out.
    """
    rows = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "fingerprints")
    named, smallest = _groups(rows, F.col("doc_id"), radius)
    by_print = named.join(smallest, "component").select(F.col("f").alias("fingerprint"), F.col("first").alias("component_id"))
    return rows.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with
    all its columns. Of repeated rows one stays; a row without a doc_id only stays if its
    whole group has none, and then one row of the group does. Groups never mix, whether their
    rows share a doc_id or have none."""
    digest = F.xxhash64(docs.text)
    rows = docs.select("doc_id", digest.alias("digest"), fingerprint("text", shingle).alias("fingerprint"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    _, chosen = _groups(stored(rows, "fingerprints"), first, radius)
    chosen = chosen.select(F.col("first.doc_id").alias("chosen_id"), F.col("first.digest").alias("chosen_digest"))
    same = [docs.doc_id.eqNullSafe(chosen.chosen_id), digest == chosen.chosen_digest]
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])

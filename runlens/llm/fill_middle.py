"""Fill-in-the-middle: a text is cut at two word ends and its parts are put in another order.

A unit is a word with the white space before it; white space at the end of a text is a unit of
its own. To find the cuts, a text is divided into chunks where a rolling hash of its last bytes
meets a condition, so equal passages give equal chunks wherever they stand. A chunk is summed up
once (words, characters, whether it begins and ends inside a word) and kept by its content, so
copies and shared passages are only looked up. Adding up the chunks of a text gives its units,
and tells which chunk holds a cut; only that chunk is read again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

CHUNK_BITS = 10  # a chunk ends at one in 2 ** CHUNK_BITS places
LONGEST = 1 << 15  # bytes after which a chunk ends in any case
CACHE_BYTES = 64 << 20  # chunks a Python worker keeps before it starts anew

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_ROLLED = 16  # bytes that the rolling hash looks back

_CUTS = T.StructType([T.StructField(n, T.LongType()) for n in ("n", "prefix_chars", "middle_chars")])


def chunk_ends(raw: np.ndarray) -> np.ndarray:
    """Ends of the content-defined chunks of some bytes, never inside a character."""
    rolled = _GEAR[raw]
    for back in range(1, _ROLLED):
        rolled[back:] += _GEAR[raw[:-back]] << np.uint32(back)
    # The top bits depend on all the bytes looked back on.
    meets = (rolled >> np.uint32(32 - CHUNK_BITS)) == 0
    meets[:-1] &= (raw[1:] & 0xC0) != 0x80
    return np.flatnonzero(meets) + 1


class Chunks:
    """Summaries of the chunks a Python worker has seen, by their content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Words and characters of a chunk, and whether it begins and ends inside a word."""
        found = self.known.get(chunk)
        if found is None:
            if self.size > CACHE_BYTES:
                self.__init__()
            words = len(chunk.split())
            found = (words, len(chunk.decode()), not chunk[:1].isspace(), not chunk[-1:].isspace())
            self.known[chunk] = found
            self.size += len(chunk)
        return found


_CHUNKS = Chunks()  # of this Python worker


def divided(text: bytes, ends: np.ndarray) -> list[bytes]:
    """The chunks of one text between ``ends``; overlong ones are divided at characters."""
    out, start = [], 0
    for end in [*ends.tolist(), len(text)]:
        while end - start > LONGEST:
            at = start + LONGEST
            while text[at] & 0xC0 == 0x80:
                at -= 1
            out.append(text[start:at])
            start = at
        if end > start:
            out.append(text[start:end])
            start = end
    return out


class Units:
    """Number and places of the units of one text, from the summaries of its chunks."""

    def __init__(self, chunks: list[bytes], cache: Chunks):
        self.chunks = chunks
        parts = [cache.summary(c) for c in chunks]
        # A word that goes on in the next chunk ends there.
        goes_on = [a[3] and b[2] for a, b in zip(parts, parts[1:])] + [False]
        self.word_ends = list(accumulate(p[0] - more for p, more in zip(parts, goes_on)))
        self.chars = [0, *accumulate(p[1] for p in parts)]
        words = self.word_ends[-1] if parts else 0
        self.n = words + (bool(parts) and not parts[-1][3])

    def end_of(self, unit: int) -> int:
        """Characters up to the end of the first ``unit`` units."""
        if unit == 0:
            return 0
        if unit > self.word_ends[-1]:  # the white space at the end
            return self.chars[-1]
        k = bisect_left(self.word_ends, unit)
        nth = unit - (self.word_ends[k - 1] if k else 0)
        for _, word in zip(range(nth), _WORD.finditer(self.chunks[k])):
            end = word.end()
        return self.chars[k] + len(self.chunks[k][:end].decode())


def _cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[tuple[int, int, int]]:
    raw, at = W.utf8(texts)
    ends = chunk_ends(raw) if len(raw) else np.empty(0, np.int64)
    among = np.searchsorted(ends, at, "right")
    out = []
    for k in range(len(texts)):
        # A place near the start of a text was found by the bytes of the one before it.
        own = ends[among[k] : among[k + 1]] - at[k]
        units = Units(divided(raw[at[k] : at[k + 1]].tobytes(), own[own >= _ROLLED]), _CHUNKS)
        low, high = sorted((int(first[k]) % (units.n + 1), int(second[k]) % (units.n + 1)))
        start = units.end_of(low)
        out.append((units.n, start, units.end_of(high) - start))
    return out


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    a, b = first.to_numpy(), second.to_numpy()
    rows = []
    for i, j in W.bounded(W.utf8(texts)[1], 8 << 20):
        rows += _cut(texts.slice(i, j - i), a[i:j], b[i:j])
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _CUTS.names)


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_rate: int = 80, seed: int = 42) -> DataFrame:
    """doc_id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``rate`` percent of the documents are cut, the others stay plain; of those cut, ``spm_rate``
    percent put the suffix first (``spm``), the others the prefix (``psm``), each part behind its
    mark. The choice and the cuts follow from ``seed`` and the doc_id alone. A text that is NULL,
    empty or holds a mark stays plain. Rows with equal ids are cut alike; a NULL id counts as the
    empty one. An empty table gives an empty one; further columns are left out.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("key", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), key.alias("key")).select("doc_id", "text", *draws)
    cut = rows.select("*", _cuts("text", "h1", "h2").alias("c"))

    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= rate)
    form = F.when(plain, PLAIN).when(F.col("h4") % 100 < spm_rate, SPM).otherwise(PSM)
    start, size = F.col("c.prefix_chars"), F.col("c.middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), start.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (start + 1).cast("int"), size.cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (start + size + 1).cast("int"), F.char_length("text")))
    output = (
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    is_cut = F.col("form") != PLAIN
    return cut.withColumn("form", form).select(
        "doc_id", F.col("c.n").alias("n"), "form", F.when(is_cut, start).alias("prefix_chars"),
        F.when(is_cut, size).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, mark, -1), following, 1)

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, PREFIX), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, SUFFIX), between(SUFFIX, PREFIX))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)

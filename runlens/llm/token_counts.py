"""Token counts of documents of any length.

Short documents are encoded in place. Huge ones are cut into overlapping chunks that Spark
spreads over the tasks, so that no task has to encode a whole one. Neighbouring chunks are
spliced at a boundary that both encodings share: a place in the overlap where white space
follows a word. The split pattern of byte-level BPE always cuts there, so no token crosses it
and what stands before it doesn't change what follows. An overlap without such a place is
widened until it has one, and so is one whose splice isn't an edge between two tokens of the
text around it. Each chunk counts the tokens between its two splices, found by the byte offsets
of its tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.tokens import byte_pieces

# White space (and control characters, which some patterns take for it) after anything else.
_SPLICE = re.compile(r"(?<=[^\s\x00-\x20\x7f])[ \n]")
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNKS = "array<struct<chunk:string,first:bigint,last:bigint>>"


class ByteBPE:
    """A byte-level BPE tokenizer file, encoded by the tiktoken library (same ids, faster)."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if spec["pre_tokenizer"] != plain or spec["normalizer"] or spec["model"]["type"] != "BPE":
            raise ValueError("only plain byte-level BPE files are supported")
        pieces = byte_pieces(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        taken = set(special.values())
        ranks = {piece: i for i, piece in enumerate(pieces) if i not in taken}
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.encoding = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.tokenizer_json = tokenizer_json

    def ids(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # about a million white-space characters in a row exceed its pattern's stack
            from tokenizers import Tokenizer

            return Tokenizer.from_str(self.tokenizer_json).encode(text, add_special_tokens=False).ids

    def is_edge(self, text: str, at: int, around: int) -> bool:
        """Whether a token ends at character ``at``, judged by ``around`` characters on both sides."""
        before = text[max(0, at - around) : at]
        edges = np.cumsum(self.sizes[self.ids(before + text[at : at + around])])
        return len(before.encode()) in edges

    def count_between(self, text: str, first: int, last: int) -> int:
        """Tokens from byte ``first`` to byte ``last`` (negative: the end) of a text."""
        ids = self.ids(text)
        if first == 0 and last < 0:
            return len(ids)
        edges = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        cut = np.array([first, edges[-1] if last < 0 else last])
        found = np.searchsorted(edges, cut)
        if (edges[found] != cut).any():
            raise ValueError("two chunks of a document share no token edge at their splice")
        return int(found[1] - found[0])


_LOADED: dict[int, ByteBPE] = {}  # of this Python worker


def loaded(tokenizer_json: str) -> ByteBPE:
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED[key] = ByteBPE(tokenizer_json)
    return _LOADED[key]


def overlapping_chunks(text: str, size: int, overlap: int, is_edge: Callable[[int], bool]) -> list[tuple[str, int, int]]:
    """Chunks of about ``size`` characters with the bytes from which and up to which each one
    counts (-1: to its end). ``is_edge`` confirms that a token ends at a splice."""
    out, start, first = [], 0, 0
    while True:
        end, width = start + size, overlap
        at = _splice(text, end, end + width, is_edge)
        while at is None and end + width < len(text):
            width *= 2  # no common boundary in the overlap: widen it
            at = _splice(text, end + width // 2, end + width, is_edge)
        if at is None:
            out.append((text[start:], first, -1))
            return out
        last = len(text[start:at].encode())
        out.append((text[start : end + width], first, last))
        start, first = end, len(text[end:at].encode())


def _splice(text: str, start: int, end: int, is_edge: Callable[[int], bool]) -> int | None:
    return next((m.start() for m in _SPLICE.finditer(text, start, end) if is_edge(m.start())), None)


def count_tokens(
    docs: DataFrame, tokenizer_json: str, chunk_chars: int = 1 << 16, overlap: int = 256
) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document, without added specials.

    A special token's string inside a text counts as that token. NULL and empty texts have 0
    bytes and tokens. Every row is counted by itself, whatever its doc_id (NULL and repeated
    ones included); an empty table gives an empty one; further columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        bpe = loaded(shared.value)
        return pa.array([len(bpe.ids(t.as_py())) if t.is_valid else 0 for t in texts], pa.int64())

    @F.arrow_udf(T.LongType())
    def count_chunk(chunks: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        bpe = loaded(shared.value)
        each = zip(chunks, first.to_pylist(), last.to_pylist(), strict=True)
        return pa.array([bpe.count_between(c.as_py(), a, b) for c, a, b in each], pa.int64())

    @F.udf(CHUNKS)
    def cut(text):
        bpe = loaded(shared.value)
        return overlapping_chunks(text, chunk_chars, overlap, lambda at: bpe.is_edge(text, at, overlap))

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.char_length("text") > chunk_chars + overlap, F.lit(False))
    short = rows.where(~is_long).select("doc_id", "n_bytes", count("text").alias("n_tokens"))
    chunks = (
        rows.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "n_bytes", F.explode(cut("text")).alias("c"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism * 4)
    )
    counted = chunks.select("row", "doc_id", "n_bytes", count_chunk("c.chunk", "c.first", "c.last").alias("n"))
    long = counted.groupBy("row", "doc_id", "n_bytes").agg(F.sum("n").alias("n_tokens")).drop("row")
    return short.unionByName(long)

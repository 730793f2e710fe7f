"""Alignment of two tokenizers over the same texts.

Both encode a text, and their tokens are cut into groups at the byte offsets where a token of
either ends. The offsets are found by divide and conquer: an interval is split at the shared
end nearest to its middle, looked up by bisection, and both halves are treated alike. An
interval without a shared end is a leaf, one group. All intervals of a batch are split at the
same time, so there is no Python work per token.

Two tokens are linked where they end together. One of them is then a suffix of the other, so
there are never more different links than the two vocabularies have bytes. That bounds the
table of link counts, however large the corpus is, and it can be sent to every executor.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W
from runlens.llm.storage import stored
from runlens.llm.tokens import WordTable, byte_pieces

SPACE = "▁"  # how piece vocabularies write a space
TABLE_WORDS = 400_000  # distinct words each of the two tables of a Python worker holds before it starts anew

ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("links", T.ArrayType(T.IntegerType())),
    T.StructField("groups", T.StringType()),
])


class ByteTable(WordTable):
    """Byte-level BPE that reads the strings of special tokens as plain text."""

    most = TABLE_WORDS

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.pieces = pa.array(byte_pieces(tokenizer_json), pa.binary())


class PieceTable(WordTable):
    """A sentencepiece model that puts a space before each text.

    No piece goes on over a space after something else. So a text may be cut there, and each
    part is encoded without its first space, which the model adds again.
    """

    most = TABLE_WORDS

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = self.model.piece_to_id(SPACE)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the model has pieces that span a space")
        self.pieces = pa.array(
            [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(SPACE, " ").encode()
             for i, n in enumerate(names)], pa.binary())
        self.clear()

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        got = self.model.encode([p[1:] for p in pieces], num_threads=1)
        # The model adds no space to an empty text.
        return [ids or [self.space] for ids in got]

    def edges(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        space = raw == 32
        edge = np.zeros(len(raw) + 1, bool)
        edge[1:-1] = space[1:] & ~space[:-1]
        edge[at] = True
        return np.flatnonzero(edge)


def shared_ends(a: np.ndarray, b: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Which of the ascending token ends ``a`` are also in ``b``, as ascending indices.

    ``text_at`` tells where the tokens of each text begin in ``a``, with the end added. The last
    end of a text must be shared.
    """

    def in_b(index: np.ndarray) -> np.ndarray:
        end = a[index]
        return b[np.minimum(np.searchsorted(b, end), len(b) - 1)] == end

    whole = text_at[1:] > text_at[:-1]
    low, high = text_at[:-1][whole], text_at[1:][whole] - 1
    found = [high]
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        left = np.flatnonzero(low < high)  # intervals still in search of a cut
        step = 0
        while len(left):
            for index in (middle[left] + step, middle[left] - step - 1):
                inside = (index >= low[left]) & (index < high[left]) & (cut[left] < 0)
                hit = np.flatnonzero(inside)
                hit = hit[in_b(index[hit])]
                cut[left[hit]] = index[hit]
            step += 1
            more = (cut[left] < 0) & ((middle[left] + step < high[left]) | (middle[left] - step > low[left]))
            left = left[more]
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(found))


def _encoded(table: WordTable, texts: pa.Array, raw: np.ndarray, at: np.ndarray) -> tuple:
    """Ids, where each text's ids begin, their sizes in bytes, and whether they spell the text."""
    ids, id_at = table.encode(texts)
    spelled, piece_at = W.utf8(table.pieces.take(pa.array(ids)))
    text_at = piece_at[id_at]
    same = np.diff(text_at) == np.diff(at)
    for k in np.flatnonzero(same):
        same[k] = np.array_equal(spelled[text_at[k] : text_at[k + 1]], raw[at[k] : at[k + 1]])
    return ids, id_at, np.diff(piece_at), same


class Aligner:
    """Both tokenizers in one Python worker."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = ByteTable(tokenizer_json), PieceTable(piece_model)
        n_a, n_b = len(self.a.pieces), len(self.b.pieces)
        a, b = [str(i) for i in range(n_a)], [str(i) for i in range(n_b)]
        marked = [(a, ","), (a, "|"), (b, ","), (b, ";"), (b, "")]
        self.shown = pa.array([i + mark for ids, mark in marked for i in ids], pa.large_string())
        self.at = np.cumsum([0, n_a, n_a, n_b, n_b])  # where each of them begins in ``shown``

    def align(self, texts: pa.Array) -> pa.StructArray:
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        raw, at = W.utf8(spaced)
        ids_a, at_a, size_a, same_a = _encoded(self.a, spaced, raw, at)
        ids_b, at_b, size_b, same_b = _encoded(self.b, spaced, raw, at)
        usable = same_a & same_b
        keep_a, keep_b = np.repeat(usable, np.diff(at_a)), np.repeat(usable, np.diff(at_b))
        ids_a, ids_b = ids_a[keep_a], ids_b[keep_b]
        n_a, n_b = np.diff(at_a) * usable, np.diff(at_b) * usable
        at_a, at_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        end_a, end_b = np.cumsum(size_a[keep_a]), np.cumsum(size_b[keep_b])

        last_a = shared_ends(end_a, end_b, at_a) if len(ids_a) else np.empty(0, np.int64)
        last_b = np.searchsorted(end_b, end_a[last_a])
        links = ids_a[last_a] * len(self.b.pieces) + ids_b[last_b]
        link_at = np.searchsorted(last_a, at_a)
        return pa.StructArray.from_arrays(
            [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
             pa.ListArray.from_arrays(pa.array(link_at, pa.int32()), pa.array(links, pa.int32())),
             self._groups(ids_a, ids_b, last_a, last_b, at_a, at_b)], ALIGNED.names)

    def _groups(self, ids_a, ids_b, last_a, last_b, at_a, at_b) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        mark_a, mark_b = np.full(len(ids_a), self.at[0]), np.full(len(ids_b), self.at[2])
        mark_a[last_a], mark_b[last_b] = self.at[1], self.at[3]
        mark_b[at_b[1:][at_b[1:] > at_b[:-1]] - 1] = self.at[4]
        # A group's ids of B follow all its ids of A.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = ids_a + mark_a
        order[np.arange(len(ids_b)) + np.repeat(last_a + 1, sizes_b)] = ids_b + mark_b
        text = self.shown.take(pa.array(order))
        _, text_at = W.utf8(text)
        parts = pa.LargeStringArray.from_buffers(
            len(at_a) - 1, pa.py_buffer(text_at[at_a + at_b]), pa.py_buffer(W.utf8(text)[0]))
        return parts.cast(pa.string())


_ALIGNERS: dict[int, Aligner] = {}  # of this Python worker


def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    key = hash((tokenizer_json, piece_model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(tokenizer_json, piece_model)
    return _ALIGNERS[key]


def model_file(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """doc_id and, for every document, its token numbers ``n_a`` and ``n_b``, the ``links`` (id of
    A times the size of B's vocabulary, plus id of B) and the ``groups`` as text.

    A encodes a space and the text, B the text, to which it adds the space. NULL and empty texts,
    and those that the tokens don't spell exactly, have no tokens: zeros and empty columns. Every
    row is aligned by itself; repeated rows and NULL ids are kept, further columns left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    @F.arrow_udf(ALIGNED)
    def aligned(texts: pa.Array) -> pa.Array:
        aligner = _aligner(*shared.value)
        parts = [aligner.align(part) for part in W.pieces(texts, 1 << 20)]
        return pa.concat_arrays(parts) if parts else aligner.align(texts)

    return docs.select("doc_id", aligned("text").alias("x")).select("doc_id", "x.*")


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link, n = np.unique(batch["links"].flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(link, pa.int32()), pa.array(n, pa.int64())], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how many places of the corpus link each pair of ids."""
    return aligned.select("links").mapInArrow(_count_links, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """Add ``n_best``, the links whose pair is its B id's most frequent one (ties included), and
    ``count_sum``, the counts of all links added up. ``n_pieces`` is the size of B's vocabulary."""
    counts = link_counts(aligned).toArrow().sort_by("link")  # bounded by the vocabularies, see above
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    top = np.zeros(n_pieces, np.int64)
    np.maximum.at(top, link % n_pieces, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == top[link % n_pieces]))

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def scores(links: pa.Array) -> pa.Array:
        known, count, best = shared.value
        at = np.searchsorted(known, links.flatten().to_numpy())
        sizes = pc.list_value_length(links).to_numpy()
        link_at = np.append(0, np.cumsum(sizes))
        sums = [pa.array(W.per_text(x[at], link_at), pa.int64()) for x in (best, count)]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return aligned.select("*", scores("links").alias("s")).select(*aligned.columns, "s.*")


def vocabulary_size(piece_model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """``align_tokens`` with the scores of ``score_links``, and a SHA-256 of the groups in place of
    their text. The alignment is stored once and serves both the counts and the scores."""
    aligned = align_tokens(docs, tokenizer_json, piece_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "alignment")
    return score_links(kept, vocabulary_size(piece_model))

"""Encoding with byte-level or word-level BPE through a table of distinct words.

Most words of a corpus repeat. Texts are cut before every run of white space that follows a
word, and between a letter and a punctuation mark. The tokenizers' own split patterns always
cut there too, so the ids of a text are the ids of its pieces in order. Each distinct piece of a batch is looked up in the
task's word table and encoded by the tokenizers library only when it is new there; the ids
are then joined back by position. Decoding joins ids to their pieces of text.

The table lives in the task that reads the texts: a table shared by the whole corpus would
have to travel to every document again, which shuffles more bytes than the texts have.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W

# The size a task's word table reaches before it starts anew (this bounds memory, and changes
# no result): about 40 bytes for each word.
TABLE_WORDS = 2_000_000

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.isin(np.arange(256), np.frombuffer(b",.;:!?)#$%&*", np.uint8))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def word_edges(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Cut texts before each white-space run that follows a word and between an ASCII letter
    and a mark. The pieces between the cuts tile the texts."""
    space = W.IS_SPACE[raw]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[:1] = False
    cuts = np.flatnonzero(cut)
    # White space beyond ASCII or a control character before the run may belong to it: no cut.
    before = raw[cuts - 1]
    third = raw[np.maximum(cuts - 3, 0)]
    unsure = (before < 0x20) | (before == 0x7F)
    unsure |= (before >= 0x80) & ((raw[np.maximum(cuts - 2, 0)] == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    edge = np.zeros(len(raw) + 1, bool)
    edge[cuts[~unsure]] = True
    edge[1:-1] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
    edge[at] = True
    return np.flatnonzero(edge)


class WordTable:
    """Ids of the distinct pieces seen by one task, by the pieces' 64-bit hashes."""

    most = TABLE_WORDS

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)  # ascending
        self.rows = np.empty(0, np.int32)  # of each key, in the order the pieces came
        self.ids = np.empty(0, np.int32)
        self.at = np.zeros(1, np.int64)

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def edges(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        return word_edges(raw, at)

    def add(self, keys: np.ndarray, pieces: pa.Array) -> None:
        ids, sizes = [self.ids], [np.empty(0, np.int64)]
        for i in range(0, len(pieces), 5000):
            some = pieces.slice(i, 5000).to_pylist()
            got = self.ids_of(some)
            sizes.append(np.fromiter(map(len, got), np.int64, len(got)))
            ids.append(np.fromiter(chain.from_iterable(got), np.int32, int(sizes[-1].sum())))
        rows = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        order = np.argsort(keys)
        where = np.searchsorted(self.keys, keys[order])
        self.keys, self.rows = np.insert(self.keys, where, keys[order]), np.insert(self.rows, where, rows[order])
        self.ids = np.concatenate(ids)
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(np.concatenate(sizes))])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table's row of each distinct key, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int32), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.rows[at], self.keys[at] == keys

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin among them."""
        raw, at = W.utf8(texts)
        if not len(raw):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        edges = self.edges(raw, at)
        coded = pa.array(W.word_hashes(raw, edges[:-1], edges[1:])).dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.keys) > self.most:
            self.clear()
        rows, known = self.look_up(distinct)
        if not known.all():
            offsets = pa.py_buffer(edges.astype(np.int32))
            pieces = pa.StringArray.from_buffers(len(edges) - 1, offsets, pa.py_buffer(raw))
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))  # codes number by first use
            self.add(distinct[~known], pieces.take(pa.array(first[~known])))
            rows, _ = self.look_up(distinct)
        sizes = np.diff(self.at)[rows]
        sizes, starts = sizes[codes], self.at[rows][codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(edges, at)]


_TABLES: dict[int, WordTable] = {}  # of this Python worker, by tokenizer


def word_table(tokenizer_json: str) -> WordTable:
    key = hash(tokenizer_json)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = WordTable(tokenizer_json)
    return _TABLES[key]


def encode(spark: SparkSession, text: Column | str, tokenizer_json: str) -> Column:
    """The token ids of a text, as the tokenizers library gives them without added specials.

    Texts of any length are encoded whole. A NULL or empty text has no ids (an empty array).
    """
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(texts: pa.Array) -> pa.Array:
        table = word_table(shared.value)
        out = []
        for part in W.pieces(texts, 4 << 20):
            ids, at = table.encode(part)
            out.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes each id of a byte-level BPE vocabulary stands for, by id.

    Such vocabularies write a byte as a printable character: itself where it is printable,
    else the next free code point from 256 on.
    """
    spec = json.loads(tokenizer_json)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    char = {chr(b): b for b in shown}
    char |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    vocab = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [b""] * (max(vocab.values()) + 1)
    for piece, i in vocab.items():
        known = all(c in char for c in piece)
        out[i] = bytes(char[c] for c in piece) if known else piece.encode()
    return out


def decode(spark: SparkSession, ids: Column | str, tokenizer_json: str) -> Column:
    """The text of byte-level BPE ids, special tokens included: ids are joined to the table of
    pieces (as large as the vocabulary) and the pieces of a row concatenated. Bytes that form
    no UTF-8 character become U+FFFD. A NULL or empty array gives an empty text."""
    shared = spark.sparkContext.broadcast(byte_pieces(tokenizer_json))

    @F.arrow_udf(T.StringType())
    def text_of(lists: pa.Array) -> pa.Array:
        table = pa.array(shared.value, pa.binary())
        out = []
        lists = pc.fill_null(lists, [])
        for i, j in W.bounded(lists.offsets.to_numpy(), 2_000_000):
            part = lists.slice(i, j - i)
            at = part.offsets.to_numpy().astype(np.int32)
            got = table.take(part.values.slice(at[0], at[-1] - at[0]))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(at - at[0]), got), b"")
            try:
                out.append(joined.cast(pa.string()))
            except pa.ArrowInvalid:
                out.append(pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return text_of(ids)

"""Vectorised views of the words in a batch of texts.

A word is a run of bytes outside the six ASCII white-space characters (tab, line feed,
vertical tab, form feed, carriage return, space). All helpers work on the UTF-8 bytes that
Arrow hands over, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE_BYTES = b"\t\n\v\f\r "
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE_BYTES, np.uint8))

_PIECE = 1 << 16  # bytes hashed at a time, so that the working arrays stay in the cache
_BASE = 0x9E3779B97F4A7C15  # any odd number; powers of it weigh positions
_ONE = np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = _ONE
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _PIECE + 1)
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ONE


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of a common multiplicative hash)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them, with the end added.
    A NULL text counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def bounded(at: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``most`` items each (one row at least), where the items of
    row k are those from ``at[k]`` to ``at[k + 1]``."""
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, j
        i = j


def pieces(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """The array in slices of at most ``max_bytes`` of text (one text at least)."""
    for i, j in bounded(utf8(texts)[1], max_bytes):
        yield texts.slice(i, j - i)


def word_spans(
    raw: np.ndarray, at: np.ndarray, gaps: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each text's words begin among them.
    ``gaps`` says of each of the 256 bytes whether it stands between words."""
    word = ~gaps[raw]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    begins[edge] |= word[edge]
    ends[edge - 1] |= word[edge - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, a function of its bytes alone."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + _PIECE, "right"))
        if j <= i:  # a single word longer than a piece
            out[i] = xxhash.xxh64_intdigest(raw[low : ends[i]].tobytes())
            i += 1
            continue
        part = raw[low : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _UP[: len(part)], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * _DOWN[first]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, word_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position on, and the positions (ascending) where
    so many words of one text follow. Equal word sequences have equal hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    rolled = mix((sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 2**64), n))
    whole = np.ones(n, bool)
    for back in word_at[1:-1]:  # windows that would run over the end of a text
        whole[max(0, back - size + 1) : back] = False
    where = np.flatnonzero(whole)
    return rolled[where], where


def covered(n_words: int, where: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``n_words`` words lies in a window of ``size`` words starting at one
    of ``where``."""
    step = np.zeros(n_words + 1, np.int32)
    np.add.at(step, where, 1)
    np.add.at(step, np.minimum(where + size, n_words), -1)
    return np.cumsum(step[:-1]) > 0


def per_text(values: np.ndarray, word_at: np.ndarray) -> np.ndarray:
    """The sum of the values of each text's words."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[word_at[1:]] - total[word_at[:-1]]

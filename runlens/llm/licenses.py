"""License texts and notices inside documents, found by patience alignment.

A template is aligned with a stretch of text by the words that occur exactly once in both:
the longest sequence of them that ascends on both sides holds the anchors. The gaps between
anchors are aligned the same way, down to gaps without such words, where equal words at either
end still match. The share of the template's words that found a partner is its coverage.

A text is cut into overlapping stretches of twice a template's length, so every copy lies whole
in one of them and a text of any length costs in proportion to it. Stretches that hold too few
of the template's words to reach the wanted coverage are passed over, which loses nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm import words as W

COVERAGE = 0.8
FULL_TEXT = 500  # words from which a match is a license's full text, not a notice
FOUND = "array<struct<license:string,coverage:double,first_word:bigint,last_word:bigint>>"

_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Template:
    """``names``: words without which a text isn't this license, however much of it matches.
    ``others``: words that make a passage the notice of another license."""

    license: str
    text: str
    names: tuple[str, ...] = ()
    others: tuple[str, ...] = ()


def _full_text(name: str) -> str:
    return files("runlens.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def _creative_commons() -> Iterator[Template]:
    """Notices of the six licenses, by their full names and by their short ones."""
    terms = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for chosen in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        short, full = "-".join(["BY", *chosen]), "-".join(["Attribution", *(terms[t] for t in chosen)])
        others = tuple(w for t in terms if t not in chosen for w in (t, terms[t]))
        names = ("creative", "commons", "attribution", *(terms[t] for t in chosen))
        yield Template(f"CC-{short}", f"Licensed under CC {short} 4.0", ("cc", *short.split("-")), others)
        yield Template(f"CC-{short}", f"under the Creative Commons {full} License", names, others)
        notice = f"licensed under a Creative Commons {full} 4.0 License"
        yield Template(f"CC-{short}", notice, names, others)


def _gnu() -> Iterator[Template]:
    """Notices of the GNU licenses: the usual file header, and the name in a sentence."""
    for license, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")):
        names = ("gnu", "general", *kind.split())
        others = tuple({"lesser", "affero"} - {kind.strip().lower()})
        yield Template(license, f"under the terms of the GNU {kind}General Public License", names, others)
        yield Template(license, f"This work is licensed under the GNU {kind}General Public License, version 3", names, others)
        yield Template(
            license,
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind}General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version",
            names,
            others,
        )


TEMPLATES = (
    *_gnu(),
    *_creative_commons(),
    *(Template(name.split("-")[0], _full_text(name)) for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-2.1", "LGPL-3")),
    *(Template(name.split("-")[0], _full_text(name)) for name in ("GFDL-1.2", "GFDL-1.3", "Artistic", "BSD")),
    *(Template(name, _full_text(name)) for name in ("Apache-2.0", "MPL-1.1", "MPL-2.0", "CC0-1.0")),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        ("mozilla",),
    ),
    Template(
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use "
        "this file except in compliance with the License",
        ("mozilla",),
    ),
    Template("MIT", "Released under the MIT License", ("mit",)),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache",)),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
    ),
)


def _ascending(partners: list[int]) -> list[int]:
    """Indices of a longest ascending subsequence, by piling cards up in ascending order."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for i, value in enumerate(partners):
        at = bisect_left(tops, value)
        below.append(piles[at - 1] if at else -1)
        tops[at : at + 1] = [value]
        piles[at : at + 1] = [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = below[i]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both lists."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if a[i] in place]
        anchors = [anchors[k] for k in _ascending([j for _, j in anchors])]
        if anchors:
            pairs += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:], strict=False)]
    return sorted(pairs)


def _align_one(own: list, here: list, need: int) -> list[tuple[int, int]]:
    """Align a template with one copy of it. Where copies follow each other no word is unique, so
    each place where the template may begin is then tried by itself."""
    pairs = align(own, here)
    if len(pairs) < need <= (Counter(own) & Counter(here)).total():
        for j in (j for j, word in enumerate(here[: len(own) + 1]) if word == own[0]):
            pairs = max(pairs, [(i, j + k) for i, k in align(own, here[j : j + len(own)])], key=len)
    return pairs


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, at = W.utf8(texts)
    raw = _LOWER[raw]
    starts, ends, word_at = W.word_spans(raw, at, _GAPS)
    return W.word_hashes(raw, starts, ends), word_at


@cache
def _template_words(text: str) -> np.ndarray:
    return _words(pa.array([text]))[0]


def _stretches(words: np.ndarray, word_at: np.ndarray, likely: np.ndarray, template: np.ndarray, need: int):
    """(text, first word, end) of stretches with at least ``need`` words of the template. They
    begin at every multiple of the template's length. ``likely``: positions of all words that
    any template has."""
    size = len(template)
    hits = likely[np.isin(words[likely], template)]
    text = np.searchsorted(word_at, hits, "right") - 1
    # Blocks of the template's length, numbered so that those of two texts never adjoin.
    block = (hits - word_at[text]) // size + (word_at[text] // size + 2 * text)
    known, first, n = np.unique(block, return_index=True, return_counts=True)
    following = np.append(np.where(np.diff(known) == 1, n[1:], 0), 0) if len(n) else n
    for k in np.flatnonzero(n + following >= need):
        t = int(text[first[k]])
        start = int(word_at[t] + (hits[first[k]] - word_at[t]) // size * size)
        yield t, start, min(start + 2 * size, int(word_at[t + 1]))


def find_in(texts: pa.Array, templates: tuple[Template, ...], least: float) -> list[list[dict]]:
    """The matches in each text, in text order; of overlapping ones of a license the longest. What a
    license's full text says of other licenses is part of that text."""
    words, word_at = _words(texts)
    found: list[list[tuple[int, dict]]] = [[] for _ in range(len(texts))]
    known = np.unique(np.concatenate([_template_words(t.text) for t in templates])) if templates else words[:0]
    likely = np.flatnonzero(np.isin(words, known))
    for template in templates:
        own = _template_words(template.text)
        others = _template_words(" ".join(template.others))
        need = int(np.ceil(least * len(own)))
        names = set(_template_words(" ".join(template.names)).tolist())
        for text, start, end in _stretches(words, word_at, likely, own, need):
            here = words[start:end].tolist()
            pairs = _align_one(own.tolist(), here, need)
            if len(pairs) < need or not names <= {here[j] for _, j in pairs}:
                continue
            # The word that tells two licenses apart may follow the last one that matched.
            passage = words[start + pairs[0][1] : min(start + pairs[-1][1] + 3, int(word_at[text + 1]))]
            if np.isin(passage, others).any():
                continue
            first = start + pairs[0][1] - int(word_at[text])
            last = start + pairs[-1][1] - int(word_at[text])
            match = {"license": template.license, "coverage": len(pairs) / len(own), "first_word": first, "last_word": last}
            found[text].append((len(pairs), match))
    return [_best(matches) for matches in found]


def _best(matches: list[tuple[int, dict]]) -> list[dict]:
    out: list[tuple[int, dict]] = []
    for n, m in sorted(matches, key=lambda x: (-x[0], -x[1]["coverage"], x[1]["last_word"] - x[1]["first_word"], x[1]["first_word"])):
        over = [(k, o) for k, o in out if o["first_word"] <= m["last_word"] and m["first_word"] <= o["last_word"]]
        if not any(o["license"] == m["license"] or k >= FULL_TEXT > n for k, o in over):
            out.append((n, m))
    return sorted((m for _, m in out), key=lambda m: (m["first_word"], m["license"]))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least: float = COVERAGE) -> DataFrame:
    """A row (doc_id, license, coverage, first_word, last_word) for each license passage.

    Words are runs of letters and digits without regard to A-Z case, counted from 0. NULL, empty
    and other texts without a license give no row; repeated rows and rows without a doc_id are
    scanned like any other; further columns are left out.
    """

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct(
                [("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
            )
        )
        return pa.array([m for part in W.pieces(texts) for m in find_in(part, templates, least)], kind)

    return docs.select("doc_id", F.explode(scan("text")).alias("m")).select("doc_id", "m.*")

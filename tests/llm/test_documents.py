"""Quality rules, near-duplicates, repeated passages and licenses against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from runlens.llm import components, licenses, quality, repeats, simhash
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_text_counts_match_a_plain_version(unique_odd):
    got = unique_odd.select("text", quality.text_stats("text").alias("s")).select("text", "s.*").collect()
    for row in got:
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)


def test_rule_accuracies_are_recovered():
    r = np.random.default_rng(5)
    truth = r.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.8, 0.6])
    votes = np.where(r.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[r.random(votes.shape) < 0.2] = quality.ABSTAIN
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_rules(patterns, n, ["a", "b", "c", "d"])
    assert abs(model.prior - 0.7) < 0.03
    for (said_good, said_good_of_bad), p in zip(model.agree.values(), right, strict=True):
        assert abs(said_good - p) < 0.05 and abs(said_good_of_bad - (1 - p)) < 0.05


def test_quality_keeps_prose_and_drops_noise(spark, odd, no_docs):
    words = "the museum of city and people in open work is to days river with boats on winter from bread".split()
    texts = [" ".join(random.Random(i).choices(words, k=80)).replace("the the", "the old") + "." for i in range(30)]
    noise = [" ".join(random.Random(i).choices(["##$$", "||", "%%", "<>", "QQ99182"], k=60)) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts + noise + ["Too short."])), "doc_id bigint, text string")
    kept = quality.keep_good(docs)
    assert {r.doc_id for r in kept.collect()} == set(range(30)) and kept.columns == docs.columns
    assert quality.keep_good(odd).where("text is null or text = ''").count() == 0
    assert quality.keep_good(no_docs).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version(unique_odd):
    for row in unique_odd.select("text", simhash.fingerprint("text").alias("f")).collect():
        assert row.f % 2**64 == plain_fingerprint(row.text)


def test_any_two_differing_bits_leave_a_table_where_both_meet():
    tables = [set(kept) for kept in simhash.covering_masks(2)]
    assert all(any(a not in t and b not in t for t in tables) for a in range(64) for b in range(a))


def test_links_match_brute_force_even_in_a_crowded_bucket(spark):
    r = random.Random(3)
    far = [r.getrandbits(64) for _ in range(60)]
    near = [f ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for f in far[:30]]
    crowd = [far[0] ^ (a << 5) for a in range(200)]  # all alike but for eight bits
    signed = sorted({f - (1 << 64) if f >> 63 else f for f in far + near + crowd})
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "f bigint"), 2).collect()
    expected = {(a, b) for a in signed for b in signed if a > b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(row) for row in links} == expected and len(links) == len(expected)


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 400)]
    links = spark.createDataFrame([*chain, *star, (1, 2), (2, 3), (3, 1), (5, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.components(links).collect()}
    expected = dict.fromkeys(range(100, 161), 100) | dict.fromkeys([7, *range(300, 400)], 7) | dict.fromkeys([1, 2, 3], 1)
    assert {k: v for k, v in got.items() if k != 5} == expected
    assert components.components(links.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(odd, no_docs):
    found = simhash.near_duplicates(odd)
    assert found.count() == odd.count()
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in found.collect()}
    passage = next(f for i, f in groups if i == 6)
    assert groups[7, passage] == groups[6, passage] == groups[None, passage] == 6
    assert groups[0, 0] == groups[1, 0] == groups[2, 0] == groups[None, 0] == 0
    kept = simhash.keep_one(odd)
    # Two different texts have the id 9.
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 9, 9, 10, 12, 13, 14, 15]
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one(no_docs).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [prose(seed, 80) for seed in range(20, 26)]
    rows = [(None, t) for t in texts[:3]] + [(None, texts[0]), (7, texts[3]), (7, texts[4])]
    rows += [(8, texts[5]), (8, texts[5]), (None, texts[5]), (9, texts[5])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept if r.doc_id is None) == sorted(texts[:3])
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id) == sorted([(7, texts[3]), (7, texts[4]), (8, texts[5])])


def without_repeats(rows: list[tuple]) -> dict:
    """id -> (words, words left), with every window of 50 words compared as it stands."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        out[i] = (len(own), [w for k, w in enumerate(own) if k not in gone])
    return out


def test_repeated_passages_match_brute_force(unique_odd):
    rows = [tuple(r) for r in unique_odd.collect()]
    expected = without_repeats(rows)
    got = repeats.remove_repeats(unique_odd).collect()
    assert len(got) == len(rows) and sum(r.n_removed for r in got) > 9000
    for row in got:
        n, left = expected[row.doc_id]
        assert (row.n_words, row.n_words - row.n_removed, WORD.findall(row.text or "")) == (n, len(left), left)


def test_passages_split_over_many_groups(unique_odd, monkeypatch):
    together = {tuple(r) for r in repeats.remove_repeats(unique_odd).collect()}
    monkeypatch.setattr(repeats, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(repeats, "SET_BYTES", 1)
    assert {tuple(r) for r in repeats.remove_repeats(unique_odd).collect()} == together


def test_repeats_among_rows_that_mostly_lack_an_id(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(repeats, "SET_BYTES", 1)
    passage = prose(1000, 60)
    rows = [(i if i % 10 == 0 else None, prose(i, 90) + (passage if i % 4 == 0 else "")) for i in range(200)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # Document 0 has the passage first. It goes from all others, also from those without an id.
    assert [r.n_removed for r in got if r.n_removed] == [60] * 49
    assert {r.doc_id for r in got if r.n_removed} == {None, *range(20, 200, 20)}
    assert max(r.n_words for r in got if r.doc_id is None) > 90


def test_sets_that_travel_grow_in_proportion_to_the_corpus():
    small, large = (repeats.group_count(size) for size in (10 << 40, 100 << 40))
    assert 9 < large**2 / small**2 < 11
    assert repeats.group_count(0) == 1


def test_repeats_leave_equal_ids_and_empty_tables_alone(odd, no_docs):
    got = repeats.remove_repeats(odd)
    assert got.columns == [*odd.columns, "n_words", "n_removed"] and got.count() == odd.count()
    assert {r.n_removed for r in got.where("doc_id = 6").collect()} == {0}
    late = got.where("doc_id is null and n_words > 0").first()
    assert late.n_removed == late.n_words
    assert repeats.remove_repeats(no_docs).count() == 0


def test_license_texts_are_found_despite_changes(spark, odd, no_docs):
    mit = next(t.text for t in licenses.TEMPLATES if t.license == "MIT" and len(t.text) > 100)
    changed = mit.replace("free of charge", "at no charge").replace("\n", " ").upper()
    texts = [(1, "word " * 500 + changed + " word" * 500), (2, "Licensed under the Apache License, Version 2.0"),
             (3, "The license of the driver was valid under the law of the city")]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(got)] == [(1, "MIT"), (2, "Apache-2.0")]
    assert 0.9 < min(r.coverage for r in got) and min(r.first_word for r in got if r.doc_id == 1) >= 500
    assert licenses.scan_licenses(odd).count() == licenses.scan_licenses(no_docs).count() == 0


def test_usual_notices_and_full_texts_name_their_license():
    notices = {
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or any later version.": "GPL",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 2.1 of the License.": "LGPL",
        "Foo is distributed under the terms of the GNU Affero General Public License.": "AGPL",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, you can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "CC-BY-SA",
        "This article is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY",
        "Photos are licensed under CC BY-SA 4.0 unless noted": "CC-BY-SA",
        "Photos are licensed under CC BY 4.0 unless noted": "CC-BY",
        "Photos are licensed under CC BY-NC 4.0 unless noted": "CC-BY-NC",
    }
    for ahead in range(0, 40, 3):
        texts = pa.array(["word " * ahead + n for n in notices])
        found = licenses.find_in(texts, licenses.TEMPLATES, licenses.COVERAGE)
        assert [{m["license"] for m in ms} for ms in found] == [{name} for name in notices.values()]
    whole = [t for t in licenses.TEMPLATES if len(t.text) > 5000]
    bodies = pa.array([" ".join(t.text.split()[100:]) for t in whole])
    for template, ms in zip(whole, licenses.find_in(bodies, licenses.TEMPLATES, licenses.COVERAGE), strict=True):
        assert template.license == max(ms, key=lambda m: m["last_word"] - m["first_word"])["license"]


def test_each_of_many_copies_in_a_row_is_found():
    notice = next(t.text for t in licenses.TEMPLATES if t.license == "ISC") + " "
    texts = pa.array(["word " * ahead + notice * 5 for ahead in range(0, 33, 4)])
    for ms in licenses.find_in(texts, licenses.TEMPLATES, licenses.COVERAGE):
        assert [(m["license"], m["coverage"]) for m in ms] == [("ISC", 1.0)] * 5


def test_alignment_ascends_on_both_sides():
    r = random.Random(8)
    for _ in range(200):
        a, b = (r.choices("abcdefghij", k=r.randrange(12)) for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))


def test_columns_with_clashing_names_survive(odd):
    wide = odd.withColumns({c: F.lit(1) for c in ("fingerprint", "component_id", "ids", "f", "stats", "doc", "p")})
    for kept in (quality.keep_good(wide), simhash.keep_one(wide)):
        assert kept.columns == wide.columns and kept.count() >= 0
    assert repeats.remove_repeats(wide).count() == wide.count()

"""Fill-in-the-middle, tokenizer alignment and the quality classifier on made-up documents."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm import alignment, classifier, fill_middle, tokens
from runlens.llm.quality import text_stats
from tests.llm.conftest import prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def middle_of(doc_id: int, text: str, rate: int) -> tuple:
    """Form, units and output of one document, word by word."""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or c % 100 >= rate:
        return "plain", len(units), text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if d % 100 < 80:
        return "spm", len(units), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("bits, longest", [(10, 1 << 15), (3, 40)])
def test_outputs_match_a_plain_version_and_give_the_text_back(spark, unique_odd, monkeypatch, bits, longest):
    more = [(100 + i, t) for i, t in enumerate(["<", "a<P", "x <M> y", "<S", " lead", "trail \n", "é" * 90, "🙂 " * 60, "<" * 50 + " >P>" * 9])]
    docs = unique_odd.unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))
    if longest == 40:  # many chunks, whatever the size of the text
        monkeypatch.setattr(fill_middle, "CHUNK_BITS", bits)
        monkeypatch.setattr(fill_middle, "LONGEST", longest)
        for doc_id, text in docs.collect():
            raw = (text or "").encode()
            ends = fill_middle.chunk_ends(np.frombuffer(raw, np.uint8)) if raw else np.empty(0, int)
            units = fill_middle.Units(fill_middle.divided(raw, ends), fill_middle.Chunks())
            expected = UNIT.findall(text or "")
            assert units.n == len(expected)
            for k in {0, 1, units.n // 3, units.n // 2, units.n - 1, units.n} & set(range(units.n + 1)):
                assert units.end_of(k) == len("".join(expected[:k]))
        return
    filled = fill_middle.fill_in_middle(docs, rate=90)
    got = filled.select("*", fill_middle.restored("output", "form").alias("back")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == len(texts) and len({r.form for r in got}) == 3
    for r in got:
        assert (r.form, r.n, r.output) == middle_of(r.doc_id, texts[r.doc_id], 90)
        assert r.back == texts[r.doc_id]


def test_middles_of_odd_rows(odd, no_docs):
    assert fill_middle.fill_in_middle(odd).count() == odd.count()
    assert fill_middle.fill_in_middle(no_docs).count() == 0


def test_groups_and_links_match_a_walk_over_all_ends(spark, unique_odd):
    file, model = tokens.tokenizer_file(BYTE_BPE), alignment.model_file(PIECE_BPE)
    a = Tokenizer.from_str(file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_a = tokens.byte_pieces(file)
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    more = ["a▁b is no plain text", "<s> </s> <unk> <0x41>", "  two  spaces   three", "aaaa" * 40, "   wide", "漢字かな交じり文"]
    docs = unique_odd.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id bigint, text string"))
    expected, counts = {}, Counter()
    for doc_id, text in docs.collect():
        ids = [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            if {b"".join(bytes_a[i] for i in ids[0]), b"".join(bytes_b[i] for i in ids[1])} != {(" " + text).encode()}:
                ids = [], []
        ends = [dict(zip(np.cumsum([len(known[i]) for i in own]).tolist(), range(1, len(own) + 1)))
                for own, known in zip(ids, (bytes_a, bytes_b))]
        shared = sorted(ends[0].keys() & ends[1].keys())
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in shared)]
        groups = ["|".join(",".join(map(str, own[p:q])) for own, p, q in zip(ids, one, two)) for one, two in zip(cuts, cuts[1:])]
        links = [(ids[0][i - 1], ids[1][j - 1]) for i, j in cuts[1:]]
        counts.update(links)
        expected[doc_id] = (len(ids[0]), len(ids[1]), links, ";".join(groups))
    aligned = alignment.align_tokens(docs, file, model).checkpoint()
    assert {r.doc_id: (r.n_a, r.n_b, [divmod(x, 32_000) for x in r.links], r.groups) for r in aligned.collect()} == expected
    assert expected[100][0] == 0 and expected[101][0] > 0
    top = Counter()
    for (_, piece), n in counts.items():
        top[piece] = max(top[piece], n)
    for r in alignment.score_links(aligned, 32_000).collect():
        links = expected[r.doc_id][2]
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == top[x[1]] for x in links)


def test_shared_ends_of_random_tokens():
    r = np.random.default_rng(4)
    for density in (0.02, 0.3, 0.9):
        last = np.cumsum(r.integers(1, 400, 30))
        a, b = (np.union1d(last, r.choice(last[-1], int(density * last[-1]), False) + 1) for _ in "ab")
        at = np.append(0, np.searchsorted(a, last) + 1)
        assert a[alignment.shared_ends(a, b, at)].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_of_odd_rows(odd, no_docs):
    file, model = tokens.tokenizer_file(BYTE_BPE), alignment.model_file(PIECE_BPE)
    assert alignment.aligned_documents(odd, file, model).count() == odd.count()
    assert alignment.aligned_documents(no_docs, file, model).count() == 0


def test_trees_learn_what_no_single_split_can_tell():
    r = np.random.default_rng(2)
    x = r.random((4000, 5))
    label = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = classifier.grow(x[:3000], label[:3000])
    score = model.score(x[3000:])
    assert ((score > 0.5) == label[3000:]).mean() > 0.97 and 0 <= score.min() <= score.max() <= 1
    assert classifier.grow(x[:5], np.ones(5)).score(x).tolist() == pytest.approx([6 / 7] * 4000)


def test_classifier_on_held_out_documents(spark):
    # Made-up texts: prose, and the same prose drowned in signs.
    rows = [(i, prose(i, 80) if i % 3 else " | ".join(prose(i, 60).split()), int(i % 3 > 0)) for i in range(900)]
    data = spark.createDataFrame([*rows, (None, "", None), (901, None, None)], "doc_id bigint, text string, quality int")
    got = classifier.classify(data.drop("quality"), data.drop("text")).join(data.select("doc_id", "quality"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.quality is not None]
    assert 180 < len(held) < 270 and np.mean([r.predicted == r.quality for r in held]) > 0.97
    assert all(r.predicted == (r.score >= 0.7) for r in got)


def test_labels_of_held_out_documents_change_nothing(spark, odd, no_docs):
    rows = [(i, prose(i, 40), i % 2) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    flipped = data.withColumn("quality", F.when(classifier.is_held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality")))
    stats = data.select("doc_id", text_stats("text").alias("stats"))
    one, other = (classifier.learn(stats, d, "quality") for d in (data, flipped))
    assert np.array_equal(one.value, other.value) and np.array_equal(one.threshold, other.threshold)
    labels = data.select("doc_id", "quality")
    assert classifier.classify(odd, labels).count() == odd.count()
    assert len({r.score for r in classifier.classify(odd, labels.limit(0)).collect()}) == 1
    assert classifier.classify(no_docs, labels).count() == 0

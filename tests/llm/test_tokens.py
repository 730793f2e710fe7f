"""Token ids, counts and files against the tokenizers library (files from TOKENIZER_DIR)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm import token_counts, token_files, tokens

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokens.tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_ids_equal_those_of_the_library(spark, unique_odd, name):
    plain = library(name)
    got = unique_odd.select("text", tokens.encode(spark, "text", tokens.tokenizer_file(name)).alias("ids")).collect()
    for row in got:
        assert row.ids == plain.encode(row.text or "", add_special_tokens=False).ids


def test_decoding_gives_the_text_back(spark, unique_odd):
    file = tokens.tokenizer_file(BYTE_BPE)
    ids = unique_odd.select("text", tokens.encode(spark, "text", file).alias("ids"))
    for row in ids.withColumn("back", tokens.decode(spark, "ids", file)).collect():
        assert row.back == (row.text or "")


def test_cut_characters_decode_as_in_the_library(spark):
    plain = library(BYTE_BPE)
    ids = plain.encode("🙂é", add_special_tokens=False).ids
    rows = spark.createDataFrame([(ids[:k],) for k in range(len(ids) + 1)] + [(None,)], "ids array<int>")
    for row in rows.select("ids", tokens.decode(spark, "ids", tokens.tokenizer_file(BYTE_BPE)).alias("text")).collect():
        assert row.text == plain.decode(row.ids or [], skip_special_tokens=False)


def test_counts_of_chunked_documents(odd, no_docs):
    plain = library(BYTE_BPE)
    file = tokens.tokenizer_file(BYTE_BPE)
    expected = sorted(
        (-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids))
        for r in odd.collect()
    )
    for size, overlap in ((1 << 16, 256), (500, 4)):  # the small ones cut most texts, and widen overlaps
        got = token_counts.count_tokens(odd, file, size, overlap).select(F.coalesce("doc_id", F.lit(-1)), "n_bytes", "n_tokens")
        assert sorted(tuple(r) for r in got.collect()) == expected
    assert token_counts.count_tokens(no_docs, file).count() == 0


def test_very_long_white_space_is_counted(spark):
    text = "a" + " " * 1_000_001 + "b c"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    expected = len(library(BYTE_BPE).encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(docs, tokens.tokenizer_file(BYTE_BPE)).first().n_tokens == expected


def test_a_splice_that_is_no_token_edge_is_passed_over():
    text, refused = "word " * 400, []

    def is_edge(at: int) -> bool:
        refused.append(at)
        return len(refused) > 60

    chunks = token_counts.overlapping_chunks(text, 500, 16, is_edge)
    assert len(refused) > 60 and chunks[0][2] == refused[60]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << min(i, 60) for i in range(40)] + [0, 3])  # would need 40 bits without a limit
    lengths = token_files.code_lengths(counts, 12)
    assert lengths[40] == 0 and lengths.max() <= 12 and lengths[counts > 0].min() >= 1
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    even = token_files.code_lengths(np.array([5, 5, 5, 5]), 12)
    assert even.tolist() == [2, 2, 2, 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_token_files_return_what_was_written(spark, scratch, seed):
    r = np.random.default_rng(seed)
    sizes = [0, 1, 511, 512, 513, 5000, 3, 0, 40]
    rows = [(i, (r.zipf(1.3, n) % 49_000).tolist()) for i, n in enumerate(sizes)] + [(99, None)]
    order = [rows[i] for i in r.permutation(len(rows))]
    token_files.write_tokens(spark.createDataFrame(order, "doc_id bigint, ids array<int>"), f"{scratch}/t")
    start = 0
    got = token_files.read_tokens(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert [g.doc_id for g in got] == [i for i, _ in rows]
    for g, (_, ids) in zip(got, rows, strict=True):
        assert (g.start, g.n_tokens, np.frombuffer(g.ids, "<u4").tolist()) == (start, len(ids or []), ids or [])
        start += g.n_tokens


def test_token_files_with_one_kind_of_id_and_with_none(spark, scratch):
    one = spark.createDataFrame([(1, [7, 7]), (1, [7]), (None, [7])], "doc_id bigint, ids array<int>")
    token_files.write_tokens(one, f"{scratch}/one")
    got = token_files.read_tokens(spark, f"{scratch}/one").orderBy("start").collect()
    assert [(g.doc_id, g.start, g.n_tokens) for g in got] in ([(None, 0, 1), (1, 1, 1), (1, 2, 2)], [(None, 0, 1), (1, 1, 2), (1, 3, 1)])
    token_files.write_tokens(one.limit(0), f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0

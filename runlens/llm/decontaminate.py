"""Benchmark passages in training text, found with a positional inverted index.

The index stores where each word of the benchmark stands in the corpus: a posting is a
(document, position) pair under its term. A phrase is looked up from its rarest word: the
postings of that word, moved back by its offset in the phrase, are the only places where the
phrase can begin. The lists of the other words, each moved by its own offset, are then
intersected with these places; a place on all lists is an exact match. ``near_matches`` asks
only that the words stand close together, in any order.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.operators.joins import broadcast_if_small

PHRASE = 10  # words of a benchmark item that count as a copy when they stand in a row
SMALL = 32 << 20  # bytes of stored terms or phrases up to which they are broadcast
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and a-z


def split_words(text: Column | str) -> Column:
    """Lower-cased (A-Z) words of digits, letters and non-ASCII characters. The first and last
    element may be empty, where the text begins or ends with other characters."""
    return F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), _BETWEEN)


def count_words(words: Column) -> Column:
    """How many words ``split_words`` gave; pass the column that holds them."""
    blank = (words[0] == "").cast("long") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long")
    return F.coalesce(F.when(words.isNotNull(), F.size(words) - blank), F.lit(0)).cast("long")


def phrases_of(items: DataFrame, length: int = PHRASE) -> DataFrame:
    """(phrase, n, offset, word, item_id): every ``length`` consecutive words of each item, or
    all words of a shorter one. ``phrase`` is the text of its words, ``n`` their number."""
    words = F.filter(split_words("text"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        items.select("item_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
        .select("item_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n"), F.posexplode("words"))
        .select("phrase", "n", F.col("pos").alias("offset"), F.col("col").alias("word"), "item_id")
    )


def row_key() -> Column:
    """Stands for a document in the index. Rows that share both id and text share their
    matches; the same id with another text doesn't mix with them."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc, pos, term) of all ``terms`` (word, term) in the texts, stored."""
    words = docs.select(row_key().alias("doc"), F.posexplode(split_words("text")).alias("pos", "word"))
    return stored(words.join(broadcast_if_small(terms, SMALL), "word").select("doc", "pos", "term"), "postings")


class _Phrases:
    """Stored phrases with numbers for words and phrases, and their rarest words."""

    def __init__(self, items: DataFrame, docs: DataFrame, length: int):
        rows = phrases_of(items, length).select("*", F.xxhash64("phrase").alias("p"), F.xxhash64("word").alias("term"))
        rows = stored(rows, "phrases")
        self.items = rows.select("p", "item_id").distinct()
        self.index = build_index(docs, stored(rows.select("word", "term").distinct(), "terms"))
        self.words = rows.select("p", "n", "offset", "term").distinct()
        frequency = self.index.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
        rarest = Window.partitionBy("p").orderBy("times", "offset")
        # A phrase with a word that the corpus lacks has no match; counting the rest shows it.
        known = self.words.join(frequency, "term").withColumn("rank", F.row_number().over(rarest))
        whole = F.count(F.lit(1)).over(Window.partitionBy("p")) == F.col("n")
        ranked = known.withColumn("whole", whole).where("whole").drop("whole", "times")
        self.ranked = stored(ranked, "ranked")

    def places(self, rank: int) -> DataFrame:
        """(doc, p, n, start): where each phrase would begin by its word of this rank."""
        words = broadcast_if_small(self.ranked.where(F.col("rank") == rank).drop("rank"), SMALL)
        begin = (F.col("pos") - F.col("offset")).alias("start")
        return self.index.join(words, "term").select("doc", "p", "n", begin).where("start >= 0")


def phrase_matches(items: DataFrame, docs: DataFrame, length: int = PHRASE) -> tuple[DataFrame, DataFrame]:
    """Exact matches (doc, p, start, n) of every phrase, and the (p, item_id) pairs."""
    known = _Phrases(items, docs, length)
    rarest, second = known.places(1), known.places(2)
    both = rarest.join(second, ["doc", "p", "n", "start"], "left_semi")
    # Repeated rows share their key, so each of their places and postings comes several times.
    places = stored(rarest.where("n = 1").unionByName(both).distinct(), "places")
    # Only documents with such a place matter from here on.
    near = broadcast_if_small(stored(places.select("doc").distinct(), "candidates"), SMALL)
    index = known.index.join(near, "doc", "left_semi")
    others = broadcast_if_small(known.ranked.where("rank > 1").select("p", "offset", "term"), SMALL)
    expected = places.join(others, "p").select("doc", "p", "n", "start", (F.col("start") + F.col("offset")).alias("pos"), "term")
    found = expected.join(index, ["doc", "pos", "term"]).groupBy("doc", "p", "n", "start").agg(F.count_distinct("pos").alias("k"))
    several = found.where("k = n - 1").drop("k")
    single = places.where("n = 1").select("doc", "p", "n", "start")
    return stored(several.unionByName(single), "matches"), known.items


def near_matches(items: DataFrame, docs: DataFrame, within: int = 20, length: int = PHRASE) -> DataFrame:
    """(doc_id, item_id) where all different words of one of the item's phrases stand at most
    ``within`` words from an occurrence of its rarest word, in any order."""
    known = _Phrases(items, docs, length)
    rarest = broadcast_if_small(known.ranked.where("rank = 1").select("p", "term"), SMALL)
    anchor = known.index.join(rarest, "term").select("doc", "p", F.col("pos").alias("at"))
    terms = known.ranked.select("p", "term").distinct()
    needed = terms.groupBy("p").agg(F.count(F.lit(1)).alias("terms"))
    close = F.abs(F.col("pos") - F.col("at")) <= within
    found = anchor.join(terms, "p").join(known.index, ["doc", "term"]).where(close)
    full = found.groupBy("doc", "p", "at").agg(F.count_distinct("term").alias("terms")).join(needed, ["p", "terms"])
    ids = docs.select("doc_id", row_key().alias("doc"))
    return full.select("doc", "p").distinct().join(known.items, "p").join(ids, "doc").select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int = PHRASE) -> DataFrame:
    """doc_id, n_words, n_hit (words inside a copied phrase) and item_ids (sorted as text) of
    every document.

    NULL and empty texts have no words. Items without words match nothing; items may repeat.
    Rows are judged one by one, whatever their doc_id; further columns are left out. Empty
    tables give an empty result, or one without hits.
    """
    matches, owners = phrase_matches(items, docs, length)
    span = F.sequence("start", F.col("start") + F.col("n") - 1)
    hit = matches.select("doc", F.explode(span).alias("pos")).distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    pairs = matches.select("doc", "p").distinct().join(owners, "p").select("doc", F.col("item_id").cast("string")).distinct()
    found = pairs.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    split = docs.select("doc_id", row_key().alias("doc"), split_words("text").alias("words"))
    rows = split.select("doc_id", "doc", count_words(F.col("words")).alias("n_words"))
    return rows.join(hit.join(found, "doc", "left"), "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def keep_clean(docs: DataFrame, items: DataFrame, length: int = PHRASE) -> DataFrame:
    """The rows of ``docs`` without any copied phrase, with all their columns."""
    matches, _ = phrase_matches(items, docs, length)
    hit = matches.select(F.col("doc").alias("_doc")).distinct()
    return docs.join(hit, row_key() == F.col("_doc"), "left_anti")

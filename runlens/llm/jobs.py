"""The operators applied to a folder of tables (``documents``, ``pages``, ``benchmark``), each
over all rows and whole texts. A job takes the session and the folder and returns a table of
digests and counts with one row for each input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import alignment, classifier, decontaminate, fill_middle, licenses, pages, quality, repeats, simhash
from runlens.llm import token_counts, token_files, tokens, urls
from runlens.llm.storage import stored, table
from runlens.session import work_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
MAX_TOKENS = 1024  # context length that over_limit compares with

URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a coded token folder, read it back, and return where each one
    lies in the stream of ids, with a checksum of its ids."""
    ids = tokens.encode(spark, "text", tokens.tokenizer_file(WORD_BPE)).alias("ids")
    encoded = table(spark, data_dir, "documents").select("doc_id", ids)
    ended = encoded.select("doc_id", F.concat("ids", F.array(F.lit(END_OF_DOCUMENT))).alias("ids"))
    path = work_dir(spark, "token-file")
    token_files.write_tokens(stored(ended, "ids"), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the basic rules, and the final verdict."""
    stats = table(spark, data_dir, "documents").select("doc_id", quality.text_stats("text").alias("stats"))
    stats = stored(stats, "stats")
    s = F.col("stats")
    kept = quality.is_kept(s, quality.learn_rules(stats))
    shown = [s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return stats.select("doc_id", *shown, quality.base_failed(s).alias("base_failed"), kept.alias("kept"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    cleaned = repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    spaced = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    words = F.trim(F.regexp_replace(spaced, " {2,}", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=2)
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", shown.alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside copied benchmark phrases, and a digest of the items."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokens.tokenizer_file(BYTE_BPE))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    text = table(spark, data_dir, "pages").select("page_id", "url", pages.extract_text("html").alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return with_token_digests(spark, table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def with_token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    tokenizer = tokens.tokenizer_file(BYTE_BPE)
    encoded = docs.select("doc_id", tokens.encode(spark, "text", tokenizer).alias("ids"))
    decoded = encoded.withColumn("text", tokens.decode(spark, "ids", tokenizer))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    model = urls.fit_urls(urls.labelled_urls(spark))
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES, model)


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in the documents, with their places and coverage."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    filled = fill_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    docs, model = table(spark, data_dir, "documents"), alignment.model_file(PIECE_BPE)
    found = alignment.aligned_documents(docs, tokens.tokenizer_file(BYTE_BPE), model)
    n_links = F.size("links").cast("long")
    return found.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return classifier.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))

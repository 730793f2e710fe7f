"""From raw documents to token ids: the stages that a training corpus passes, in order.

Each stage takes the session, the documents that its predecessor kept and the folder of the
input tables. ``run`` stores the result of every stage in the shared checkpoint folder and
reads it again for the next one, so a lost executor never repeats an earlier stage. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontaminate, quality, repeats, simhash, tokens
from runlens.llm.jobs import BYTE_BPE
from runlens.llm.storage import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=3, radius=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without a word go."""
    cleaned = repeats.remove_repeats(docs).where("n_removed < n_words or n_removed = 0")
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that copy a passage of the benchmark."""
    return decontaminate.keep_clean(docs, table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document; ``intact`` says whether its ids decode to the text."""
    tokenizer = tokens.tokenizer_file(BYTE_BPE)
    encoded = docs.select("doc_id", "text", tokens.encode(spark, "text", tokenizer).alias("ids"))
    decoded = tokens.decode(spark, "ids", tokenizer) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), decoded.alias("intact"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

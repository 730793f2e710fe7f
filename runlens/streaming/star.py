"""The whole flow as one stream: messages are landed, normalized and added to the star tables.

Every micro-batch writes its landing rows, then the members it brings, then its fact rows. A
batch that stopped between two writes runs again under the same number. It replaces its own
landing and fact rows and finds the members it already added, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens import schemas
from runlens.operators import normalize
from runlens.sources import star_tables, tables
from runlens.streaming import ingest
from runlens.streaming.common import keep_state_on_disk


def load_batch(spark: SparkSession, messages: DataFrame, root: str, batch_id: int) -> None:
    """Land one micro-batch and load its events."""
    ingest.land_batch(spark, messages, f"{root}/landing", batch_id)
    landed = tables.read_landing(spark, f"{root}/landing").where(F.col("batch_id") == batch_id)
    # Kept while the batch is loaded; a lost executor's part is computed again from the landing rows.
    events = normalize.events_normalized(landed.select(schemas.LANDING_COLUMNS)).persist()
    load = F.lit(f"{batch_id:012d}")
    star_tables.add_members(spark, events, root, load)
    star_tables.add_facts(spark, events, root, load)
    events.unpersist()


def start_star_load(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    checkpoint: str,
    given: Mapping[str, DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream into the tables under ``root``, whose dimensions begin as ``given``.

    A redelivered message is dropped, however late; a late one is kept. Start the query again
    with the same ``root`` and ``checkpoint`` to go on where it stopped.
    """
    keep_state_on_disk(spark)
    star_tables.start_tables(spark, root, given)
    writer = ingest.unique_messages(messages).writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(spark, batch, root, batch_id)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

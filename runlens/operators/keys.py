"""Dense, gap-free numbering in a total order, without a single-task global window.

A global ``row_number()`` sends every row to one task. Instead rows are range-partitioned
on the order (sampled boundaries keep partitions balanced, even when one key prefix is
hot), sorted within partitions, tagged with their partition and local position, and
materialized with a reliable checkpoint so that the layout cannot change between the
count and the numbering. Only one count per partition is aggregated; the running offsets
over that tiny table are joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str = "id",
    first_id: int | Column = 1,
    num_partitions: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Add ``id_col`` = first_id, first_id + 1, ... following ``order`` (ascending).

    The numbering is a function of the data only: it does not depend on how the input
    is split. Ties in ``order`` get distinct ids in an unspecified order, so pass a
    unique order for stable ids.

    ``presorted`` states that the partitions of ``df`` already follow ``order`` (for
    instance after a range shuffle on a prefix of it); only the rows inside each
    partition are then sorted, saving a second shuffle.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if presorted:
        ranged = df
    elif num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order_cols)
    else:
        ranged = df.repartitionByRange(*order_cols)
    tagged = (
        ranged.sortWithinPartitions(*order_cols)
        .withColumn("_rl_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rl_tag"), _LOCAL_BITS)
    local = F.col("_rl_tag") - F.shiftleft(part, _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_rl_part")).agg(F.count(F.lit(1)).alias("_rl_n"))
    offsets = counts.select(
        "_rl_part",
        F.coalesce(
            F.sum("_rl_n").over(
                Window.orderBy("_rl_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rl_offset"),
    )
    base = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return (
        tagged.withColumn("_rl_part", part)
        .join(F.broadcast(offsets), "_rl_part")
        .withColumn(id_col, (base + F.col("_rl_offset") + local).cast("bigint"))
        .drop("_rl_tag", "_rl_part", "_rl_offset")
    )

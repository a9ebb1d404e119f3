"""Dense, ordered surrogate ids without a single-task window.

A global ``row_number()`` over an unpartitioned window sorts everything in one
task.  Instead the rows are range-partitioned on the order key and sorted within
partitions, each row takes its position inside its partition, and a per-partition
offset (one small row per partition, so broadcasting it is bounded by the
partition count) turns positions into global numbers.  The range-partitioned
rows are checkpointed first, so a recomputed task can never renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from goldmeld.sources.store import materialize


def number_rows(
    df: DataFrame,
    order_cols: list[str | Column],
    out_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... in the order of ``order_cols``.

    The order key must be unique for the numbering to be reproducible.
    """
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions of a small input; merging keeps the global order.
    by_range = (
        df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(*order_cols)
    )
    ranged = (
        by_range
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .transform(materialize)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.lit(start) + F.col("_offset") + local).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )

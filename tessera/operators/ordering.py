"""Global ordering helpers: a distributed 0-based row index after a total sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def add_row_index(df: DataFrame, order: list[Column], name: str = "position",
                  cut_lineage: bool = True) -> DataFrame:
    """Add the 0-based rank of each row under ``order`` (which must be a total order).

    A global window would pull every row into one task.  Instead the rows are
    range-partitioned and sorted by ``order``; each row takes its position
    inside its partition from ``monotonically_increasing_id`` (partition index
    in the high bits, row number in the low 33 bits), and the start offset of
    every partition comes from a per-partition count -- a table with one row
    per partition, so broadcasting it is bounded by the partition count.
    The sorted rows are checkpointed first so both uses see the same layout.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    if cut_lineage:
        checkpoint_root(df.sparkSession)
        sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = (sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0).cast("bigint"))))
    offsets = F.broadcast(counts.select("_part", "_start"))
    return (sorted_df.withColumn("_part", part)
            .join(offsets, "_part")
            .withColumn(name, F.col("_start") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_part", "_start", "_mid"))

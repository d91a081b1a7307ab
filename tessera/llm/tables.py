"""Helpers for stored intermediate tables, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# A table is sent to every executor only up to this many rows of plain numbers.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for a broadcast join if its counted rows allow it; else leave it to be shuffled."""
    return F.broadcast(stored) if stored.count() <= rows else stored


def row_key() -> Column:
    """64-bit identity of a document row by its doc_id and text; nulls count as values."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.col("text").isNull(), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in the stored table ``dropped`` (row_key)."""
    return docs.withColumn("_row_key", row_key()).join(
        small_side(dropped.withColumnRenamed("row_key", "_row_key")), "_row_key", "left_anti").drop("_row_key")


def number_within(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: the 0-based number of each row among those with the same ``by``.

    The rows are stored first, and each stored part numbers its own rows from
    where the parts before it end.  So a value that most rows share is spread
    over all parts, and a task that is run again gives the same numbers.
    """
    rows = store(df.withColumn("_row", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright("_row", 33)))
    starts = rows.groupBy("_part", by).agg(F.count(F.lit(1)).alias("_n")) \
        .selectExpr("_part", by, f"sum(_n) OVER (PARTITION BY {by} ORDER BY _part) - _n AS _start")
    return rows.withColumn("_nth", F.expr(f"row_number() OVER (PARTITION BY _part, {by} ORDER BY _row) - 1")) \
        .join(starts, ["_part", by]) \
        .select(*df.columns, (F.col("_start") + F.col("_nth")).alias(name))

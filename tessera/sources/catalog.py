"""Readers of captured crawl pages and crawl seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPTURE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SEED_SCHEMA = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
])


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every fetch of a crawl, in fetch order (Parquet)."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(path)


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Crawl start points: list pages (microdata) or a home page and category (tagged)."""
    return spark.read.schema(SEED_SCHEMA).parquet(path)


def read_html_tree(spark: SparkSession, folder: str, layout: str, kind: str) -> DataFrame:
    """Captured pages stored as an HTML file tree, in the capture row shape.

    Each file becomes one successful first attempt whose URL is its path.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.html").load(folder))
    return files.select(
        F.xxhash64("path").alias("page_id"), F.lit(layout).alias("layout"),
        F.lit(kind).alias("kind"), F.col("path").alias("request_url"), F.col("path").alias("url"),
        F.lit(1).alias("attempt"), F.lit(200).alias("status"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").cast("string").alias("html"))


def read_pages(spark: SparkSession, path: str, layout: str | None = None,
               kind: str | None = None) -> DataFrame:
    """Captured pages: a Parquet capture table, or (given ``layout`` and
    ``kind``) a folder tree of ``.html`` files."""
    if layout is not None and kind is not None:
        return read_html_tree(spark, path, layout, kind)
    return read_captures(spark, path)

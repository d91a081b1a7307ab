"""Message sources and sinks: a topic log (batch or stream) and payload files.

The topic log has the broker source's row shape (key, value, topic, partition,
offset, timestamp, timestampType, headers) plus ``received_at`` and the
consumer-side ``error`` record.  Offline it is read from Parquet files; with
the Kafka connector on the classpath :func:`read_topic_stream` reads a live
topic instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_TYPE = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("fatal", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("retriable", T.BooleanType()),
    T.StructField("str", T.StringType()),
    T.StructField("txn_requires_abort", T.BooleanType()),
])

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("error", ERROR_TYPE),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored topic log (Parquet) as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of topic-log Parquet files as a stream; new files are new input.

    ``glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic_stream(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Subscribe to live topics from the earliest offset (needs the Kafka connector).

    Adds the columns the archive expects: ``received_at`` (processing time)
    and a null ``error`` -- the connector surfaces broker errors as query
    failures rather than rows.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", "earliest")
           .option("includeHeaders", "true")
           .load())
    return raw.select(
        "key", "value", "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "timestampType",
        "headers", F.localtimestamp().alias("received_at"),
        F.lit(None).cast(ERROR_TYPE).alias("error"))


def read_payload_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored binary-file listing (path, modificationTime, length, content)."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_payload_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read every file of ``folder`` whole, as bytes; nothing is parsed."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
          .option("recursiveFileLookup", "true").load(folder))
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz")
                     .alias("modificationTime"), "length", "content")


def read_payload_stream(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Watch ``folder`` for payload files; each new file is one row with its whole content.

    Spark's file sources pass over files of length zero, so those give no row.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    df = (spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", glob)
          .option("recursiveFileLookup", "true").load(folder))
    return df.withColumn("modificationTime", F.col("modificationTime").cast("timestamp_ntz"))


def write_topic(messages: DataFrame, sink: str, path_or_servers: str) -> None:
    """Send (topic, key, value) rows, with ``headers`` if they have any: to Kafka, or to a Parquet folder offline.

    A failed send fails the write, so the job ends only when every row is
    stored or acknowledged.
    """
    out = messages.select(*[c for c in ("topic", "key", "value", "headers") if c in messages.columns])
    if sink == "kafka":
        (out.write.format("kafka").option("kafka.bootstrap.servers", path_or_servers).option("includeHeaders", "true")
         .option("kafka.acks", "all").save())
    else:
        out.write.mode("append").parquet(path_or_servers)


def read_topic(spark: SparkSession, topics: list[str], source: str,
               servers: str | None = None) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset.

    ``source`` is ``"kafka"`` (with ``servers``) or a folder of stored
    topic-log Parquet files watched as a stream; either way the rows have the
    broker source's shape plus ``received_at`` and ``error``.
    """
    if source == "kafka":
        return read_topic_stream(spark, servers or "", topics)
    stream = read_message_stream(spark, source)
    return stream.filter(F.col("topic").isin(topics) | F.col("topic").isNull())


def write_payload_archive(parts: DataFrame, path: str, mode: str = "append") -> None:
    """Store raw key/value parts (topic, partition, offset, received_at, part,
    file_name, bytes) in the raw archive table, bytes exactly as received."""
    parts.write.mode(mode).parquet(path)


def write_envelope_archive(envelopes: DataFrame, path: str, mode: str = "append") -> None:
    """Store one UTF-8 JSON envelope per message with its file name (json_file, envelope)."""
    envelopes.write.mode(mode).parquet(path)

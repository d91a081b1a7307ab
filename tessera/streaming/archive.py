"""Checkpointed, exactly-once archive of a topic log.

A message can be delivered again, and an earlier delivery can arrive after a
later one.  The stream therefore keeps the earliest delivery of every message
as keyed state, and each micro-batch writes the messages that it has seen
with what the state holds for them.  The last written row of a message is its
earliest delivery, whatever batches the stream was cut into.  The work of a
batch depends on its own messages, not on how much has been archived.

Every batch is written into folders named by the batch id, with overwrite: a
batch replayed after a crash replaces its own partial output, and a restart
resumes at the first unarchived input without loss or repeats.

Outputs under ``out_dir``:

* ``archive``  -- route, archive name, headers and text of each message;
* ``raw``      -- raw key and value bytes (only when not null);
* ``envelopes``-- one UTF-8 JSON envelope per message, by file name;
* ``offsets``  -- per batch, topic and partition: newly counted good
                  messages and the largest good offset; summing them gives
                  the running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as ops
from tessera.session import checkpoint_root
from tessera.sources.messages import write_envelope_archive, write_payload_archive

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "received_at", "route", "name",
                   "key_text", "value_text"]
# What tells archived messages apart; only error events have an ``event``.
IDENTITY = ["topic", "partition", "offset", "event"]
_DELIVERY = ["received_at", "key", "value", "timestamp", "timestampType", "headers", "error"]
# State on disk, so that it may outgrow the executors' memory.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def earliest_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct message of a table or stream: its earliest delivery.

    Good messages are told apart by topic, partition and offset.  Error events
    share placeholder offsets, so they differ by receive time and error too.
    Deliveries of the same instant are ordered by their contents.
    """
    event = F.when(F.col("error").isNotNull(), F.struct("received_at", "error"))
    return messages.withColumn("event", event).groupBy(*IDENTITY) \
        .agg(F.min(F.struct(*_DELIVERY)).alias("first")).select(*IDENTITY, "first.*")


def _route() -> Column:
    return ops.route(F.col("error"), F.col("key"), F.col("value"))


def _write_archive(out_dir: str, strict: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        route = _route()
        if strict:
            route = F.when(route == "fatal",
                           F.raise_error(F.lit("fatal message in the topic log"))).otherwise(route)
        rows = (batch.withColumn("route", route)
                .withColumn("name", ops.archive_base(F.col("received_at")))
                .withColumn("key_text", ops.utf8_text(F.col("key"))[0])
                .withColumn("value_text", ops.utf8_text(F.col("value"))[0]).checkpoint())
        (rows.select(*ARCHIVE_COLUMNS, "event", "headers")
         .write.mode("overwrite").partitionBy("route").parquet(f"{out_dir}/archive/batch_id={batch_id}"))
        write_payload_archive(ops.payload_parts(rows), f"{out_dir}/raw/batch_id={batch_id}", "overwrite")
        write_envelope_archive(
            rows.select(F.concat("name", F.lit(".json")).alias("json_file"), *ops.ID_COLUMNS,
                        ops.envelope().alias("envelope")),
            f"{out_dir}/envelopes/batch_id={batch_id}", "overwrite")
    return write


def _write_offsets(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("topic", "partition")
         .agg(F.count(F.lit(1)).alias("good_messages"), F.max("offset").alias("max_offset"))
         .write.mode("overwrite").parquet(f"{out_dir}/offsets/batch_id={batch_id}"))
    return write


def checkpointed_archive(stream: DataFrame, out_dir: str, checkpoint: str,
                         strict: bool = False, available_now: bool = True) -> list:
    """Start archiving ``stream`` and counting its good messages; returns both running queries.

    With ``available_now`` they process everything present and stop, which is
    how a scheduled batch-style run consumes a topic.
    """
    spark = stream.sparkSession
    checkpoint_root(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    # Each good offset is counted once, whichever of its deliveries was readable.
    counted = stream.filter((_route() == "ok") & F.col("offset").isNotNull()) \
        .select("topic", "partition", "offset").dropDuplicates()
    writers = [earliest_deliveries(stream).writeStream.outputMode("update").foreachBatch(_write_archive(out_dir, strict))
               .option("checkpointLocation", f"{checkpoint}/archive"),
               counted.writeStream.foreachBatch(_write_offsets(out_dir))
               .option("checkpointLocation", f"{checkpoint}/offsets")]
    return [(writer.trigger(availableNow=True) if available_now else writer).start() for writer in writers]


def _final_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive without rows that an earlier delivery has replaced since."""
    rows = spark.read.parquet(f"{out_dir}/archive")
    kept = [c for c in rows.columns if c not in (*IDENTITY, "batch_id")]
    return rows.groupBy(*IDENTITY).agg(F.max_by(F.struct(*kept), F.col("batch_id")).alias("last")) \
        .select(*IDENTITY, "last.*")


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every archived message once, as its earliest delivery."""
    return _final_rows(spark, out_dir).select(*ARCHIVE_COLUMNS)


def read_archived_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """(topic, partition, offset, key, value, headers) of every archived message without an error, as it was received."""
    ids = ["topic", "partition", "offset", "received_at"]
    rows = _final_rows(spark, out_dir).filter(F.col("event").isNull())
    raw = spark.read.parquet(f"{out_dir}/raw")
    # A delivery that is archived again in a later batch has the same parts.
    parts = raw.groupBy(*ids).agg(*[F.max_by(F.when(F.col("part") == part, F.col("bytes")),
                                             F.when(F.col("part") == part, F.col("batch_id"))).alias(part)
                                    for part in ("key", "value")])
    same = F.lit(True)
    for name in ids:
        same &= rows[name].eqNullSafe(parts[name])
    return rows.join(parts, same, "left").select(*[rows[c] for c in ids[:3]], "key", "value", "headers")


def running_offsets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals over all batches: good messages and next offset per topic and partition."""
    return (spark.read.parquet(f"{out_dir}/offsets")
            .groupBy("topic", "partition")
            .agg(F.sum("good_messages").alias("good_messages"),
                 (F.max("max_offset") + 1).alias("next_offset")))

"""Message archive and publish jobs, runnable against a folder holding a topic log.

``messages.parquet`` in the folder is a stored topic log in receive order;
``payload_files.parquet`` is a binary-file listing of payloads to publish.
The archive queries run the checkpointed stream of
:mod:`tessera.streaming.archive` over the log; the per-message projections
run as plain batch queries.  ``*_SQL`` constants restate results in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as ops
from tessera.session import checkpoint_root, new_run_dir
from tessera.sources.messages import (read_message_stream, read_messages, read_payload_stream, read_payload_table,
                                      write_envelope_archive, write_topic)
from tessera.streaming.archive import (checkpointed_archive, read_archive, read_archived_messages,
                                       running_offsets)

DEFAULT_TOPIC = "edo.outbound.receipts"


def _log(folder: str) -> str:
    return f"{folder.rstrip('/')}/messages.parquet"


def _log_stream(folder: str) -> str:
    """The stored log as a file pattern: a stream reads one file or a folder of part files by it, a plain path only a folder."""
    return f"{folder.rstrip('/')}/{{messages.parquet}}"


def archive_log(spark: SparkSession, source: str, out_dir: str, strict: bool = False,
                glob: str | None = None) -> str:
    """Archive everything currently in the ``source`` folder of log Parquet files."""
    for query in checkpointed_archive(read_message_stream(spark, source, glob), f"{out_dir}/out",
                                      f"{out_dir}/checkpoint", strict=strict):
        query.awaitTermination()
    return f"{out_dir}/out"


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value of every message as strict UTF-8 text with validity flags."""
    return ops.decode_payloads(read_messages(spark, _log(folder)))


def archive_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and JSON archive file names of every message."""
    return ops.archive_names(read_messages(spark, _log(folder)))


def route_messages(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Route every received message; the routed rows are stored partitioned by route.

    With ``strict`` the first fatal error event fails the job.
    """
    out = new_run_dir(spark, "routes")
    routed = ops.route_messages(read_messages(spark, _log(folder)))
    if strict:
        fatal = F.raise_error(F.lit("fatal message in the topic log"))
        routed = routed.withColumn("route", F.when(F.col("route") == "fatal", fatal).otherwise(F.col("route")))
    routed.write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "received_at",
                                          "route", "counted")


def topic_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Store one UTF-8 JSON envelope per received message under its file name; return them."""
    out = new_run_dir(spark, "envelopes")
    log = read_messages(spark, _log(folder))
    write_envelope_archive(
        log.select(F.concat(ops.archive_base(F.col("received_at")), F.lit(".json"))
                   .alias("json_file"), *ops.ID_COLUMNS, ops.envelope().alias("envelope")),
        out)
    return spark.read.parquet(out).select(*ops.ID_COLUMNS, "envelope")


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages delivered more than once."""
    return ops.redelivered_messages(read_messages(spark, _log(folder)))


def write_payload_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw key and value parts of every message and return the stored table."""
    out = new_run_dir(spark, "raw_archive")
    ops.payload_parts(read_messages(spark, _log(folder))).write.parquet(out)
    return spark.read.parquet(out)


def archive_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checkpointed archive stream over the log and return the archived rows."""
    out = archive_log(spark, _log_stream(folder), new_run_dir(spark, "archive"))
    return read_archive(spark, out)


def offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the archive stream and return its running per-partition totals."""
    out = archive_log(spark, _log_stream(folder), new_run_dir(spark, "archive"))
    return running_offsets(spark, out)


def archive_restart_check(spark: SparkSession, folder: str,
                          cut: dt.datetime | None = None) -> DataFrame:
    """Archive the log up to ``cut``, stop, restart from the checkpoint with the rest,
    and count the archived copies of every good message (1 each when exact).

    ``cut`` defaults to the middle of the log's receive-time range.  The two
    halves are landed as two files in a fresh source folder, the way new
    files arrive in a watched folder.
    """
    log = read_messages(spark, _log(folder))
    if cut is None:
        lo, hi = log.agg(F.min("received_at"), F.max("received_at")).first()
        cut = lo + (hi - lo) / 2
    run = new_run_dir(spark, "archive_restart")
    source = f"{run}/source"
    before = F.col("received_at") < F.lit(cut).cast("timestamp_ntz")
    log.filter(before).write.parquet(f"{source}/part=1")
    archive_log(spark, source, run)
    log.filter(~before).write.parquet(f"{source}/part=2")
    out = archive_log(spark, source, run)
    # Error events (routes transient and fatal) may carry a real offset; only
    # good messages are counted.
    archived = (read_archive(spark, out).filter(F.col("route").isin("ok", "invalid_utf8"))
                .groupBy("topic", "partition", "offset")
                .agg(F.count(F.lit(1)).alias("copies")))
    good = log.filter(F.col("error").isNull()).select("topic", "partition", "offset").distinct()
    ids = ["topic", "partition", "offset"]
    return (good.join(archived, [good[c].eqNullSafe(archived[c]) for c in ids], "left")
            .select(*[good[c] for c in ids],
                    F.coalesce(F.col("copies"), F.lit(0).cast("bigint")).alias("copies")))


def send_archive(spark: SparkSession, archive: str, topic: str, out_dir: str, sink: str = "parquet",
                 target: str | None = None) -> DataFrame:
    """Send the good messages of an archive to ``topic``, byte for byte and in the order of their offsets.

    The outgoing rows are stored first, in one part per group of source
    partitions, each sorted by offset; a rerun with the same ``out_dir`` sends
    the same rows.  Sent and failed counts are added to ``<out_dir>/report``.
    """
    outgoing = f"{out_dir}/outgoing"
    if not _is_complete(spark, outgoing):
        source = ["source_topic", "source_partition", "source_offset"]
        (read_archived_messages(spark, archive).withColumnsRenamed(dict(zip(["topic", "partition", "offset"], source)))
         .select(*source, F.lit(topic).alias("topic"), "key", "value", "headers")
         .repartition("source_topic", "source_partition").sortWithinPartitions(*source)
         .write.mode("overwrite").parquet(outgoing))
    rows = spark.read.parquet(outgoing)
    _send_and_report(rows, out_dir, sink, target)
    return rows


def replay_archive(spark: SparkSession, folder: str, topic: str = "replayed") -> DataFrame:
    """Archive the log, then send every good message of the archive to ``topic``; return the rows sent."""
    run = new_run_dir(spark, "replay")
    return send_archive(spark, archive_log(spark, _log_stream(folder), f"{run}/archive"), topic, run)


def publish_messages(keyed: DataFrame, sink: str, target: str) -> int:
    """Send keyed (topic, key, value) rows and return how many were stored or acknowledged."""
    obs = Observation("publish")
    sent = keyed.observe(obs, F.count(F.lit(1)).alias("sent"))
    write_topic(sent.withColumn("key", F.col("key").cast("binary")), sink, target)
    return int(obs.get.get("sent", 0))


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether an earlier write to ``path`` was finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def publish_payloads(payloads: DataFrame, topic: str, out_dir: str, sink: str = "parquet",
                     target: str | None = None) -> dict[str, int]:
    """Key each payload with a fresh UUID, persist the keyed rows, then send them.

    The keyed rows are written before sending.  A second call with the same
    ``out_dir`` finds them and sends the same keys again.  Every attempt adds
    its sent and failed counts to ``<out_dir>/report``, also one that fails.
    """
    spark = payloads.sparkSession
    keyed_path = f"{out_dir}/keyed"
    if not _is_complete(spark, keyed_path):
        # What a stopped write has left is not visible to readers.
        ops.key_messages(payloads, topic).write.mode("append").parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)
    return _send_and_report(keyed, out_dir, sink, target)


def _send_and_report(rows: DataFrame, out_dir: str, sink: str, target: str | None) -> dict[str, int]:
    counts = {"sent": 0, "failed": rows.count()}
    try:
        counts = {"sent": publish_messages(rows, sink, target or f"{out_dir}/topic"), "failed": 0}
    finally:
        rows.sparkSession.createDataFrame([tuple(counts.values())], "sent bigint, failed bigint") \
            .write.mode("append").parquet(f"{out_dir}/report")
    return counts


def publish_new_files(spark: SparkSession, source: str, topic: str, out_dir: str, sink: str = "parquet",
                      target: str | None = None, glob: str = "*") -> None:
    """Publish the files that ``source`` has gained since the last run with the same ``out_dir``, then stop.

    The stream's checkpoint remembers which files were sent.  The keyed rows
    of each batch are stored before sending, so a batch that is repeated after
    a crash sends its files under the same keys.
    """
    checkpoint_root(spark)

    def send(batch: DataFrame, batch_id: int) -> None:
        publish_payloads(batch, topic, f"{out_dir}/batches/batch_id={batch_id}", sink, target or f"{out_dir}/topic")

    (read_payload_stream(spark, source, glob).writeStream.foreachBatch(send)
     .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def publish_files(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every payload file of the listing to ``topic``; return the keyed rows sent."""
    out = new_run_dir(spark, "publish")
    publish_payloads(read_payload_table(spark, f"{folder.rstrip('/')}/payload_files.parquet"),
                     topic, out)
    return spark.read.parquet(f"{out}/keyed").select("path", "topic", "key", "value")


# ---------------------------------------------------------------------------
# The same results in SQL over the stored log
# ---------------------------------------------------------------------------

_DECODED = """
decoded AS (
  SELECT *, try(decode(key)) AS key_text, try(decode(value)) AS value_text FROM messages),
routed AS (
  SELECT *, CASE
    WHEN error IS NOT NULL AND error.code IN (-191, 3) THEN 'transient'
    WHEN error IS NOT NULL THEN 'fatal'
    WHEN (key IS NOT NULL AND key_text IS NULL) OR (value IS NOT NULL AND value_text IS NULL)
      THEN 'invalid_utf8'
    ELSE 'ok' END AS route
  FROM decoded)"""

DECODE_PAYLOADS_SQL = "WITH" + _DECODED + """
SELECT topic, partition, "offset", received_at,
       key_text, NOT (key IS NOT NULL AND key_text IS NULL) AS key_valid,
       value_text, NOT (value IS NOT NULL AND value_text IS NULL) AS value_valid
FROM decoded"""

_BASE = "'message-' || strftime(received_at, '%Y-%d-%m-%H%M%S.%f')"

ARCHIVE_NAMES_SQL = f"""
SELECT topic, partition, "offset", received_at, {_BASE} AS base,
       CASE WHEN value IS NOT NULL THEN {_BASE} || '-value.bin' END AS value_file,
       CASE WHEN key IS NOT NULL THEN {_BASE} || '-key.bin' END AS key_file,
       {_BASE} || '.json' AS json_file
FROM messages"""

ROUTE_MESSAGES_SQL = "WITH" + _DECODED + """
SELECT topic, partition, "offset", received_at, route, route = 'ok' AS counted FROM routed"""

WRITE_PAYLOAD_ARCHIVE_SQL = f"""
SELECT topic, partition, "offset", received_at, 'value' AS part,
       {_BASE} || '-value.bin' AS file_name, value AS bytes
FROM messages WHERE value IS NOT NULL
UNION ALL
SELECT topic, partition, "offset", received_at, 'key', {_BASE} || '-key.bin', key
FROM messages WHERE key IS NOT NULL"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*) AS deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (key, value, "timestamp", headers)) = 1 AS same_payload
FROM messages WHERE error IS NULL
GROUP BY topic, partition, "offset" HAVING count(*) >= 2"""

OFFSET_SUMMARY_SQL = "WITH" + _DECODED + """
SELECT topic, partition, count(DISTINCT "offset") AS good_messages, max("offset") + 1 AS next_offset
FROM routed WHERE route = 'ok' GROUP BY topic, partition HAVING count("offset") > 0"""

ARCHIVE_TOPIC_SQL = "WITH" + _DECODED + """,
firsts AS (
  SELECT * FROM routed WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset"
                             ORDER BY received_at, key NULLS FIRST, value NULLS FIRST) = 1),
errors AS (SELECT DISTINCT topic, partition, "offset", received_at, error, route FROM routed
           WHERE error IS NOT NULL)
SELECT topic, partition, "offset", received_at, route,
       'message-' || strftime(received_at, '%Y-%d-%m-%H%M%S.%f') AS name, key_text, value_text
FROM firsts
UNION ALL
SELECT topic, partition, "offset", received_at, route,
       'message-' || strftime(received_at, '%Y-%d-%m-%H%M%S.%f'), NULL, NULL
FROM errors"""

ARCHIVE_RESTART_CHECK_SQL = """
SELECT DISTINCT topic, partition, "offset", 1::BIGINT AS copies FROM messages WHERE error IS NULL"""


"""Message operators: decoding, archive names, routing, JSON envelopes and counts.

All of them are row-wise projections except the counts, so they run inside
one whole-stage-codegen span per micro-batch and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broker error codes that mean "nothing wrong, try again later":
# -191 end of partition, 3 unknown topic or partition.
TRANSIENT_CODES = [-191, 3]
# Receive-time layout of archive file names: the day comes before the month.
NAME_TIME_FORMAT = "yyyy-dd-MM-HHmmss.SSSSSS"
NAME_PREFIX = "message-"
ID_COLUMNS = ["topic", "partition", "offset", "received_at"]
ROUTES = ["ok", "transient", "fatal", "invalid_utf8"]


def utf8_text(b: Column) -> tuple[Column, Column]:
    """Strict UTF-8 decoding of a binary column: (text or null, validity or null).

    Overlong forms, surrogates, code points past U+10FFFF and stray bytes are
    invalid; a byte-order mark is kept as U+FEFF; empty bytes give ''.
    """
    s = b.cast("string")
    valid = F.is_valid_utf8(s)
    return F.when(valid, s), F.when(b.isNotNull(), valid)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Key and value as strict UTF-8 text, with validity flags (false only for bad bytes)."""
    key_text, key_valid = utf8_text(F.col("key"))
    value_text, value_valid = utf8_text(F.col("value"))
    return messages.select(*ID_COLUMNS, key_text.alias("key_text"),
                           F.coalesce(key_valid, F.lit(True)).alias("key_valid"),
                           value_text.alias("value_text"),
                           F.coalesce(value_valid, F.lit(True)).alias("value_valid"))


def archive_base(received_at: Column) -> Column:
    """``message-<yyyy-dd-MM-HHmmss.SSSSSS>`` from the receive time."""
    return F.concat(F.lit(NAME_PREFIX), F.date_format(received_at, NAME_TIME_FORMAT))


def archive_names(messages: DataFrame) -> DataFrame:
    """File names of each message's raw value, raw key and JSON envelope."""
    base = archive_base(F.col("received_at"))
    return messages.select(
        *ID_COLUMNS, base.alias("base"),
        F.when(F.col("value").isNotNull(), F.concat(base, F.lit("-value.bin"))).alias("value_file"),
        F.when(F.col("key").isNotNull(), F.concat(base, F.lit("-key.bin"))).alias("key_file"),
        F.concat(base, F.lit(".json")).alias("json_file"))


def route(messages_error: Column, key: Column, value: Column) -> Column:
    """ok / transient / fatal / invalid_utf8 for one message."""
    bad_key = key.isNotNull() & ~F.is_valid_utf8(key.cast("string"))
    bad_value = value.isNotNull() & ~F.is_valid_utf8(value.cast("string"))
    return (F.when(messages_error.isNotNull() & messages_error["code"].isin(TRANSIENT_CODES),
                   "transient")
            .when(messages_error.isNotNull(), "fatal")
            .when(bad_key | bad_value, "invalid_utf8")
            .otherwise("ok"))


def route_messages(messages: DataFrame) -> DataFrame:
    """Route of every message; only ``ok`` messages are counted."""
    r = route(F.col("error"), F.col("key"), F.col("value"))
    return messages.select(*ID_COLUMNS, r.alias("route"), (r == "ok").alias("counted"))


def base64_text(b: Column) -> Column:
    """Standard base64 with padding on one line (Spark may wrap long output at 76 characters)."""
    return F.replace(F.base64(b), F.lit("\r\n"), F.lit(""))


def _epoch_millis(ts: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(micros / 1000).cast("bigint")


def envelope(messages_cols: dict[str, Column] | None = None) -> Column:
    """The JSON envelope of a message: nulls written, non-ASCII unescaped.

    Keys in order: error, headers ([key, base64 value] pairs), key, latency,
    offset, partition, timestamp ([type, millis]), topic, value.
    """
    c = messages_cols or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    key_text, _ = utf8_text(col("key"))
    value_text, _ = utf8_text(col("value"))
    headers = F.transform(col("headers"), lambda h: F.array(h["key"], base64_text(h["value"])))
    ts = col("timestamp")
    ts_type = (F.when(ts.isNull(), F.array(F.lit(0).cast("bigint"), F.lit(-1).cast("bigint")))
               .when(col("timestampType") == 1, F.array(F.lit(2).cast("bigint"), _epoch_millis(ts)))
               .otherwise(F.array(F.lit(1).cast("bigint"), _epoch_millis(ts))))
    doc = F.struct(col("error").alias("error"), headers.alias("headers"),
                   key_text.alias("key"), F.lit(None).cast("double").alias("latency"),
                   col("offset").alias("offset"), col("partition").alias("partition"),
                   ts_type.alias("timestamp"), col("topic").alias("topic"),
                   value_text.alias("value"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def topic_envelopes(messages: DataFrame) -> DataFrame:
    """One JSON envelope per received message (repeats included)."""
    return messages.select(*ID_COLUMNS, envelope().alias("envelope"))


def payload_parts(messages: DataFrame) -> DataFrame:
    """Raw key and value bytes of every message, each only when not null.

    One narrow ``explode`` of a two-element array -- no shuffle, bytes kept
    exactly as received whatever their encoding.
    """
    base = archive_base(F.col("received_at"))
    parts = F.array(
        F.struct(F.lit("value").alias("part"), F.concat(base, F.lit("-value.bin")).alias("file_name"),
                 F.col("value").alias("bytes")),
        F.struct(F.lit("key").alias("part"), F.concat(base, F.lit("-key.bin")).alias("file_name"),
                 F.col("key").alias("bytes")))
    return (messages.select(*ID_COLUMNS, F.explode(parts).alias("p"))
            .filter(F.col("p.bytes").isNotNull())
            .select(*ID_COLUMNS, "p.part", "p.file_name", "p.bytes"))


def offset_summary(routed: DataFrame) -> DataFrame:
    """Good messages and next offset per topic and partition (distinct offsets)."""
    return (routed.filter(F.col("route") == "ok")
            .groupBy("topic", "partition")
            .agg(F.count_distinct("offset").alias("good_messages"),
                 (F.max("offset") + 1).alias("next_offset")))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Good messages delivered more than once, with first and last receipt.

    ``same_payload`` compares the smallest and largest (key, value, timestamp,
    headers) of the group, so no group is ever collected into memory.
    """
    payload = F.struct("key", "value", "timestamp", "headers")
    return (messages.filter(F.col("error").isNull())
            .groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
            .filter(F.col("deliveries") >= 2)
            .select("topic", "partition", "offset", "deliveries", "first_received",
                    "last_received", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload")))


def key_messages(payloads: DataFrame, topic: str) -> DataFrame:
    """Give each payload a random version-4 UUID key and the destination topic.

    ``uuid()`` draws new keys whenever the plan is recomputed, so callers
    persist the result before sending it anywhere.
    """
    return payloads.select("path", F.lit(topic).alias("topic"),
                           F.expr("uuid()").alias("key"), F.col("content").alias("value"))

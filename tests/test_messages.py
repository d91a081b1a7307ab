"""Message archive and publish: projections against SQL, stream restarts, publishing."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import messages as ops
from tessera.plans import messages as plans
from tessera.sources.messages import MESSAGE_SCHEMA
from tessera.streaming import archive

from .oracle import assert_same

CASES = [
    ("decode_payloads", plans.DECODE_PAYLOADS_SQL),
    ("archive_names", plans.ARCHIVE_NAMES_SQL),
    ("route_messages", plans.ROUTE_MESSAGES_SQL),
    ("write_payload_archive", plans.WRITE_PAYLOAD_ARCHIVE_SQL),
    ("redelivered_messages", plans.REDELIVERED_MESSAGES_SQL),
    ("offset_summary", plans.OFFSET_SUMMARY_SQL),
    ("archive_topic", plans.ARCHIVE_TOPIC_SQL),
    ("archive_restart_check", plans.ARCHIVE_RESTART_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), odd, sql)


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_names_routes_and_envelope(spark):
    # Messages, headers and broker errors below are made up for the test.
    t = dt.datetime(2022, 11, 3, 1, 2, 3, 4)
    err = (-191, False, "_PARTITION_EOF", False, "Broker: No more messages", False)
    fatal = (-150, True, "_FATAL", False, "Local: Fatal error", False)
    rows = [
        (b"k", "Привет".encode(), "t", 0, 5, dt.datetime(1970, 1, 1, 0, 0, 1, 999),
         0, [("h", b"\xff"), ("n", None)], t, None),
        (None, b"\xff", "t", 0, 6, None, None, None, t, None),
        (b"", b"", "t", 0, 7, t, 1, [], t, None),
        (None, None, "t", 1, 9, None, None, None, t, err),
        (None, None, None, -1, -1001, None, None, None, t, fatal),
    ]
    df = _messages(spark, rows)
    names = {r["offset"]: r for r in ops.archive_names(df).collect()}
    assert names[5]["json_file"] == "message-2022-03-11-010203.000004.json"
    assert names[6]["key_file"] is None and names[6]["value_file"].endswith("-value.bin")
    routes = [r["route"] for r in ops.route_messages(df).orderBy(F.col("offset").desc()).collect()]
    assert routes == ["transient", "ok", "invalid_utf8", "ok", "fatal"]
    env = {r["offset"]: json.loads(r["envelope"]) for r in ops.topic_envelopes(df).collect()}
    first = env[5]
    assert list(first) == ["error", "headers", "key", "latency", "offset", "partition",
                           "timestamp", "topic", "value"]
    assert first["headers"] == [["h", "/w=="], ["n", None]]
    assert first["timestamp"] == [1, 1000] and first["value"] == "Привет"
    assert env[6]["value"] is None and env[6]["timestamp"] == [0, -1]
    assert env[7]["timestamp"][0] == 2 and env[7]["key"] == ""
    assert env[9]["error"]["code"] == -191
    raw = ops.payload_parts(df).collect()
    assert sorted((r["offset"], r["part"], bytes(r["bytes"])) for r in raw) == [
        (5, "key", b"k"), (5, "value", "Привет".encode()), (6, "value", b"\xff"),
        (7, "key", b""), (7, "value", b"")]


def test_envelope_keeps_non_ascii_unescaped(spark):
    t = dt.datetime(2024, 1, 1)
    df = _messages(spark, [(b"k", "ключ".encode(), "t", 0, 1, t, 0, None, t, None)])
    assert "ключ" in ops.topic_envelopes(df).first()["envelope"]


def test_publish_keys_are_v4_distinct_and_stable(spark, sf001):
    out = plans.publish_files(spark, sf001, "dest")
    rows = out.collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r["key"]) for r in rows)
    assert len({r["key"] for r in rows}) == len(rows)
    assert {r["key"] for r in out.collect()} == {r["key"] for r in rows}
    listing = spark.read.parquet(f"{sf001}/payload_files.parquet")
    assert out.select("path", "value").exceptAll(listing.select("path", F.col("content").alias("value"))).count() == 0
    assert out.count() == listing.count()


def test_a_failed_publish_is_counted_and_sends_the_same_keys_again(spark, tmp_path):
    # Made-up payloads; a file in the target's place makes the first attempt fail.
    files = spark.createDataFrame([("a", bytearray(b"<x/>")), ("b", bytearray())], "path string, content binary")
    out, blocked = str(tmp_path / "run"), tmp_path / "taken"
    blocked.write_text("in the way")
    with pytest.raises(Exception):
        plans.publish_payloads(files, "t", out, target=f"{blocked}/topic")
    keys = {row.key for row in spark.read.parquet(f"{out}/keyed").collect()}
    assert plans.publish_payloads(files, "t", out) == {"sent": 2, "failed": 0}
    assert {bytes(row.key).decode() for row in spark.read.parquet(f"{out}/topic").collect()} == keys
    assert {tuple(row) for row in spark.read.parquet(f"{out}/report").collect()} == {(0, 2), (2, 0)}


def _delivery(offset, minute, key, topic="t", error=None, headers=None):
    t = dt.datetime(2024, 1, 1, 0, minute)
    return key, b"value " + (key or b""), topic, 0, offset, t, 0, headers, t, error


def test_earliest_delivery_wins_however_the_stream_is_cut(spark, tmp_path):
    # Deliveries and broker errors are made up for the test.
    eof = (-191, False, "_PARTITION_EOF", False, "no more", False)
    parts = [[_delivery(1, 5, b"late"), _delivery(2, 1, b"only"), _delivery(3, 2, b"first"), _delivery(9, 3, None, error=eof)],
             [_delivery(1, 2, b"early"), _delivery(3, 9, b"again"), _delivery(9, 3, None, error=eof)],
             [_delivery(1, 7, b"later"), _delivery(4, 8, b"\xff"), _delivery(9, 4, None, error=eof)]]
    expected = [(1, "early"), (2, "only"), (3, "first"), (4, None), (9, None), (9, None)]
    source, run = f"{tmp_path}/source", f"{tmp_path}/run"
    for number, part in enumerate(parts):
        _messages(spark, part).write.parquet(f"{source}/part={number}")
        out = plans.archive_log(spark, source, run)
    rows = archive.read_archive(spark, out).collect()
    assert sorted((r.offset, r.key_text) for r in rows if r.key_text) == expected[:3]
    assert sorted(r.offset for r in rows) == [offset for offset, _ in expected]
    assert archive.running_offsets(spark, out).collect() == [("t", 0, 3, 4)]
    whole = f"{tmp_path}/whole"
    again = archive.read_archive(spark, plans.archive_log(spark, source, whole)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_replayed_messages_equal_the_archived_ones(spark, tmp_path):
    # Messages are made up for the test: null and empty parts, repeated headers, and text that is not UTF-8.
    headers = [("h", b"\xff"), ("h", None), ("a", b"")]
    rows = [_delivery(k, k % 7, None if k % 5 == 0 else bytes([k]), f"t{k % 2}", headers=headers if k % 3 else None)
            for k in range(40)]
    rows.append(("k".encode(), None, "t0", 0, 90, None, None, [], dt.datetime(2024, 1, 1), None))
    rows.append((b"", b"", "t0", 0, 91, None, None, [], dt.datetime(2024, 1, 1), None))
    rows.append(_delivery(92, 1, None, error=(-1, True, "x", False, "x", False)))
    _messages(spark, rows + rows[:10]).write.parquet(f"{tmp_path}/source")
    out = plans.archive_log(spark, f"{tmp_path}/source", f"{tmp_path}/run")
    sent = plans.send_archive(spark, out, "dest", f"{tmp_path}/send").collect()
    found = sorted(repr((r.source_topic, r.source_offset, r.key, r.value, r.headers)) for r in sent)
    assert found == sorted(repr((topic, offset, key, value,
                                 None if heads is None else [Row(key=k, value=v) for k, v in heads]))
                           for key, value, topic, _, offset, _, _, heads, *_ in rows[:-1])
    again = plans.send_archive(spark, out, "dest", f"{tmp_path}/send").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, sent))
    assert spark.read.parquet(f"{tmp_path}/send/topic").count() == 2 * len(sent)


def test_a_log_of_several_part_files_is_archived_whole(spark, tmp_path):
    # Messages are made up for the test.
    _messages(spark, [_delivery(k, k, b"k") for k in range(6)]).repartition(3).write.parquet(f"{tmp_path}/messages.parquet")
    folder = str(tmp_path)
    assert sorted(r.offset for r in plans.archive_topic(spark, folder).collect()) == list(range(6))
    assert plans.offset_summary(spark, folder).collect() == [("t", 0, 6, 6)]
    assert sorted(r.source_offset for r in plans.replay_archive(spark, folder).collect()) == list(range(6))


def test_strict_routing_stops_at_a_fatal_event(spark, tmp_path):
    # The broker error is made up for the test.
    _messages(spark, [_delivery(1, 1, b"k", error=(-150, True, "_FATAL", False, "x", False))]) \
        .write.parquet(f"{tmp_path}/messages.parquet")
    assert plans.route_messages(spark, str(tmp_path)).first()["route"] == "fatal"
    with pytest.raises(Exception, match="fatal message"):
        plans.route_messages(spark, str(tmp_path), strict=True)


def test_only_new_files_are_published(spark, tmp_path):
    source, out = tmp_path / "files", str(tmp_path / "run")
    source.mkdir()
    # Made-up payloads: one is empty and gives no message, one is no text.
    contents = {"a.bin": b"\xff\x00", "b.bin": b"", "c.bin": "письмо".encode()}
    for name in ("a.bin", "b.bin"):
        (source / name).write_bytes(contents[name])
    plans.publish_new_files(spark, str(source), "out", out)
    first = {bytes(r["key"]): bytes(r["value"]) for r in spark.read.parquet(f"{out}/topic").collect()}
    assert list(first.values()) == [contents["a.bin"]]
    (source / "c.bin").write_bytes(contents["c.bin"])
    for _ in range(2):
        plans.publish_new_files(spark, str(source), "out", out)
    later = {bytes(r["key"]): bytes(r["value"]) for r in spark.read.parquet(f"{out}/topic").collect()}
    assert len(later) == 2 and first.items() < later.items() and contents["c.bin"] in later.values()

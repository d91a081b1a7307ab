"""Shards of nearly equal bytes whose documents are alike, cut out by a k-d tree.

The tree halves the shards again and again.  Each node is cut along the
metadata dimension in which its documents spread widest, at the weighted
median of their sizes.  Medians come from histograms that Spark sums up for
all nodes of a level at once and refines where the median falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import number_within, read_table, store

SHARDS = 24
DIMENSIONS = ("_size", "_lang", "_source")
# Groups of equal texts above this share of a shard are placed before the tree
# is cut; at most SHARDS / HEAVY of them exist, for any corpus.
HEAVY = 1 / 128
# A median is exact enough once the histogram bin it falls in holds this share of a shard.
TOLERANCE = 1 / 2000
# Keys have this many bits: first the place along the dimension, then a hash.
KEY_BITS, PLACE_BITS, BIN_BITS = 60, 20, 12


def _unit(name: str) -> Column:
    """A metadata value as a place between 0 and 1; null is 0."""
    return F.coalesce(F.pmod(F.xxhash64(name), F.lit(1 << 20)) / float(1 << 20), F.lit(0.0))


def _place_heavy(groups: list, total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """Shard of each heavy group that fits whole, and the bytes that every shard still has to get."""
    goal, filled, placed = total / shards, [0] * shards, {}
    for group in sorted(groups, key=lambda g: (-g.bytes, g.digest)):
        shard = min(range(shards), key=filled.__getitem__)
        if group.copies == 1 or filled[shard] + group.bytes <= goal:
            placed[group.digest] = shard
            filled[shard] += group.bytes
    room = [max(0.0, goal - own) for own in filled]
    return placed, room


def _key(extent: dict, digest: str) -> str:
    """SQL for a row's order in a node: its place along the widest dimension, then the hash of its text."""
    low, width = extent["low"], max(extent["high"] - extent["low"], 1e-12)
    top = (1 << PLACE_BITS) - 1
    place = f"CAST(greatest(0, least({top}, floor(({extent['dim']} - {low!r}D) / {width!r}D * {top}))) AS BIGINT)"
    return f"(shiftleft({place}, {KEY_BITS - PLACE_BITS}) + shiftrightunsigned({digest}, {64 - KEY_BITS + PLACE_BITS}))"


def _cuts(rows: DataFrame, wanted: dict[int, float], tolerance: float) -> dict[int, int]:
    """For rows (node, key, size), the key in each node below which about ``wanted[node]`` bytes lie."""
    below = {node: 0 for node in wanted}          # keys under this are certainly left of the cut
    bytes_below = {node: 0.0 for node in wanted}
    shift, open_nodes = KEY_BITS, set(wanted)
    while open_nodes and shift > 0:
        shift -= BIN_BITS
        floor = F.element_at(F.create_map(*[F.lit(x) for node in sorted(open_nodes) for x in (node, below[node])]),
                             F.col("node"))
        bins = rows.where(F.col("node").isin(*open_nodes)).withColumn("bin", F.shiftright(F.col("key") - floor, shift)) \
            .where((F.col("key") >= floor) & (F.col("bin") < 1 << BIN_BITS)) \
            .groupBy("node", "bin").agg(F.sum("size").alias("bytes")).collect()
        for node in list(open_nodes):
            own = sorted((row.bin, row.bytes) for row in bins if row.node == node)
            for place, size in own:
                missing = wanted[node] - bytes_below[node]
                if size > missing:
                    below[node] += place << shift
                    if size <= tolerance or not shift:
                        if size - missing < missing:
                            below[node] += 1 << shift
                        open_nodes.remove(node)
                    break
                bytes_below[node] += size
            else:
                below[node] += (own[-1][0] + 1 if own else 0) << shift
                open_nodes.remove(node)
    return below


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text, lang, source).

    A row's size is the bytes of its text (null: none) plus 8.  Shards 0 to
    ``shards`` - 1 get nearly equal bytes.  Rows with equal texts share a shard
    unless together they are too large for that; then they are spread.  Slots
    count from 0 in every shard.  Null metadata is a value of its own, repeated
    rows are rows, and further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("digest"), _unit("lang").alias("_lang"), _unit("source").alias("_source")))
    groups = store(rows.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"),
        F.min("_lang").alias("_lang"), F.min("_source").alias("_source")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    goal = max(1.0, total / shards)
    placed, room = _place_heavy(groups.where(F.col("bytes") > HEAVY * goal).select("digest", "bytes", "copies").collect(),
                                total, shards)
    spark = docs.sparkSession
    fixed = spark.createDataFrame(list(placed.items()), "digest long, fixed int")
    rows = store(
        rows.drop("_lang", "_source").join(groups, "digest").join(F.broadcast(fixed), "digest", "left")
        .withColumn("_size", F.log2("size") / 64)
        # The rows of a group that is too large to stay whole go their own ways.
        .withColumn("digest", F.when((F.col("bytes") > HEAVY * goal) & F.col("fixed").isNull(),
                                     F.xxhash64("digest", "doc_id")).otherwise(F.col("digest")))
        .select("doc_id", "size", "text_crc32", "digest", "fixed", *DIMENSIONS))

    rest = rows.where("fixed IS NULL").withColumn("node", F.lit(0))
    nodes = {0: (0, shards)}  # by first shard: the shards that a node is still to be cut into
    while any(end - start > 1 for start, end in nodes.values()):
        extents = {row.node: row for row in rest.groupBy("node").agg(F.sum("size").alias("bytes"), *[
            f(d).alias(n + d) for d in DIMENSIONS for f, n in ((F.min, "low"), (F.max, "high"))]).collect()}
        node_key, wanted = F.lit(None).cast("long"), {}
        for node, (start, end) in nodes.items():
            if end - start > 1 and node in extents:
                own = extents[node]
                widest = max(DIMENSIONS, key=lambda d: own["high" + d] - own["low" + d])
                key = _key({"dim": widest, "low": own["low" + widest], "high": own["high" + widest]}, "digest")
                node_key = F.when(F.col("node") == node, F.expr(key)).otherwise(node_key)
                half = (start + end) // 2
                share = sum(room[start:half]) / (sum(room[start:end]) or 1)
                wanted[node] = own.bytes * share
        keyed = store(rest.withColumn("key", node_key))
        cuts = _cuts(keyed, wanted, TOLERANCE * goal)
        moved = F.col("node")
        for node, cut in cuts.items():
            start, end = nodes[node]
            moved = F.when((F.col("node") == node) & (F.col("key") >= cut), F.lit((start + end) // 2)).otherwise(moved)
        rest = keyed.withColumn("node", moved).drop("key")
        nodes = {first: (first, last) for start, end in nodes.values()
                 for first, last in ([(start, (start + end) // 2), ((start + end) // 2, end)]
                                     if end - start > 1 else [(start, end)])}
    both = rest.withColumn("shard", F.col("node")).drop("node").unionByName(
        rows.where("fixed IS NOT NULL").withColumn("shard", F.col("fixed")))
    return number_within(both.select("doc_id", "size", "text_crc32", "shard"), "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in ``documents``, with shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

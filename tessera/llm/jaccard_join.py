"""Exact similarity join of texts by the Jaccard distance of their five-word shingle sets.

Almost all pairs of texts share no shingle and lie at the largest distance,
1, from each other and from any pivot, so regions are not cut out by distance
alone.  They open around shared shingles, which every close pair must have:

1. ``candidate_texts`` keeps the texts that share enough of their smallest
   shingle hashes with other texts to have a partner at all.
2. ``region_members`` orders each text's shingles from rare to common and
   enters the text in the regions of its rarest ones.  By the pigeonhole
   principle two close texts meet in at least one region, while a passage
   that thousands of texts quote opens none.
3. ``similar_links`` measures every member against its region's pivot.  Texts
   close to the pivot form one component at once, in linear work however
   large the group.  Only members outside the region's largest component are
   then compared with the others, inside the window that the triangle
   inequality leaves: |d(x, pivot) - d(y, pivot)| <= d(x, y).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import read_table, row_key, small_side, store, without
from tessera.llm.word_hashes import shingle_sets, text_slices

# Texts link when 4 * intersection >= 3 * union, that is, at a similarity of
# 0.75; with sizes a and b this is 7 * intersection >= 3 * (a + b).
CLOSE = "7 * {common} >= 3 * ({a} + {b})"
LARGEST_DISTANCE = 0.25


def text_key(text: str = "text") -> Column:
    """64-bit identity of a text; equal texts are one text throughout the join."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _signature_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's smallest hashes are compared, and how many of them a close set surely shares.

    With a share of 11/32 compared, 3/32 of the set is common to both
    signatures of a close pair, whatever the two sizes are.
    """
    return -(-11 * sizes // 32), -(-3 * sizes // 32)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, key, score) by which texts with enough company are found.

    A plain row has no score.  What several texts of a slice share is counted
    on the spot and sent on once, without a key.  One row per text carries the
    count so far less the count needed.
    """
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            keys = batch["key"][start:stop].to_numpy()
            _, first = np.unique(keys, return_index=True)
            sets = shingle_sets(batch["text"][start:stop])
            first = np.array([i for i in first.tolist() if len(sets[i])], dtype=np.int64)
            if not len(first):
                continue
            sizes = np.array([len(sets[i]) for i in first])
            lengths, asked = _signature_lengths(sizes)
            shingles = np.concatenate([sets[i][:n] for i, n in zip(first, lengths)]).view(np.int64)
            owner = np.repeat(np.arange(len(first)), lengths)
            order = np.argsort(shingles, kind="stable")
            ranked = shingles[order]
            same = np.append(ranked[1:] == ranked[:-1], False)
            known = same.copy()
            known[1:] |= same[:-1]
            heads = known.copy()
            heads[1:] &= ~same[:-1]
            alone = order[~known]
            score = np.bincount(owner[order[known]], minlength=len(first))
            score -= asked
            own, plain, met = keys[first], len(alone), int(heads.sum())
            yield pa.record_batch({
                "shingle": np.concatenate([shingles[alone], ranked[heads], own]),
                "key": pa.array(np.concatenate([own[owner[alone]], np.zeros(met, np.int64), own]),
                                mask=np.repeat([False, True, False], [plain, met, len(own)])),
                "score": pa.array(np.concatenate([np.zeros(plain + met, np.int32), score.astype(np.int32)]),
                                  mask=np.arange(plain + met + len(own)) < plain + met)})


def candidate_texts(texts: DataFrame) -> DataFrame:
    """Keys of the texts (key, text) that may have a close partner; never misses one that has.

    Only a part of every set, its smallest hashes, is shuffled.
    """
    rows = texts.mapInArrow(_signature_rows, "shingle long, key long, score int")
    rows = rows.selectExpr(
        "key", "score",
        "min(key) OVER (PARTITION BY shingle) AS lo", "max(key) OVER (PARTITION BY shingle) AS hi",
        "bool_or(key IS NULL) OVER (PARTITION BY shingle) AS many")
    return (rows.where("key IS NOT NULL AND (score IS NOT NULL OR lo <> hi OR many)")
            .groupBy("key").agg(F.sum(F.coalesce("score", F.lit(1))).alias("score"))
            .where("score >= 0").select("key"))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            sets = shingle_sets(batch["text"][start:stop])
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.record_batch({
                "key": batch["key"][start:stop],
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                     np.concatenate(sets).view(np.int64))})


def shared_profiles(texts: DataFrame) -> DataFrame:
    """(key, size, shared): each candidate's shingles that others have too, rarest first.

    Texts that share less than the least common part of their set are dropped.
    """
    candidates = small_side(store(candidate_texts(texts)))
    sets = store(texts.join(candidates, "key", "left_semi").dropDuplicates(["key"])
                 .mapInArrow(_set_rows, "key long, shingles array<long>"))
    rows = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # A window counts in the one shuffle that also carries the rows.
    return store(rows.withColumn("texts", F.expr("count(1) OVER (PARTITION BY shingle)")).where("texts > 1")
                 .groupBy("key", "size")
                 .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
                 .where("4 * size(shared) >= 3 * size")
                 .select("key", "size", F.col("shared.shingle").alias("shared")))


def region_members(profiles: DataFrame) -> DataFrame:
    """(shingle, key, size, rest): the regions each text enters; ``rest`` bounds what it can still share."""
    window = F.expr("slice(shared, 1, CAST(size(shared) - ceil(0.75 * size) + 1 AS INT))")
    return profiles.select("key", "size", F.size("shared").alias("n"), F.posexplode(window).alias("i", "shingle")) \
        .selectExpr("shingle", "key", "size", "n - i AS rest")


def _measured(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the exact number of common shingles and the distance to pairs (a, b)."""
    def side(name):
        return profiles.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"),
                               F.col("shared").alias(f"shared_{name}"))
    return side("b").join(small_side(store(pairs)), "b").join(side("a"), "a").selectExpr(
        "a", "b", "size_a", "size_b", "size(array_intersect(shared_a, shared_b)) AS common") \
        .withColumn("distance", F.expr("1 - common / (size_a + size_b - common)"))


def similar_links(profiles: DataFrame) -> DataFrame:
    """Links (a, b) between close texts that connect exactly the texts all close pairs would connect."""
    reach = "least({x}.rest, {y}.rest) * 7 >= 3 * ({x}.size + {y}.size)"
    close = CLOSE.format(common="common", a="size_a", b="size_b")
    members = store(region_members(profiles))
    pivots = members.groupBy("shingle").agg(
        F.max(F.struct(F.expr("rest / size").alias("core"), "size", "rest", "key")).alias("p"),
        F.count(F.lit(1)).alias("n")).where("n > 1").selectExpr("shingle", "p.key AS pivot", "p.size", "p.rest")
    near = members.alias("m").join(pivots.alias("p"), "shingle") \
        .where("m.key <> p.pivot AND " + reach.format(x="m", y="p")) \
        .select(F.col("m.key").alias("a"), F.col("p.pivot").alias("b")).distinct()
    spokes = store(_measured(near, profiles))
    links = spokes.where(close).select("a", "b")

    groups = store(connected_components(links))
    placed = members.join(pivots.select("shingle", "pivot"), "shingle") \
        .join(groups.withColumnRenamed("node", "key"), "key", "left") \
        .join(spokes.select(F.col("a").alias("key"), F.col("b").alias("pivot"), "distance"), ["key", "pivot"], "left") \
        .selectExpr("shingle", "key", "size", "rest", "coalesce(component, key) AS component",
                    "if(key = pivot, 0D, distance) AS distance")
    placed = store(placed)
    largest = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                F.count(F.lit(1)).alias("parts")).where("parts > 1").select("shingle", "main")
    strays = placed.join(largest, "shingle").where("component <> main")
    rest = strays.alias("x").join(placed.alias("y"), "shingle").where(
        "x.component <> y.component AND (x.key < y.key OR y.component = x.main) AND "
        + reach.format(x="x", y="y")
        + f" AND coalesce(abs(x.distance - y.distance) <= {LARGEST_DISTANCE} + 1e-9, true)") \
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    return links.union(_measured(rest, profiles).where(close).select("a", "b"))


def _size_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(s) for start, stop in text_slices(batch["text"])
                 for s in shingle_sets(batch["text"][start:stop])]
        yield pa.record_batch({name: batch[name] for name in ("doc_id", "row_key", "key")}
                              | {"n_shingles": pa.array(sizes, pa.int64())})


def _text_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, class) of every row; near duplicates are of one class."""
    texts = docs.select("doc_id", row_key().alias("row_key"), text_key().alias("key"), "text")
    groups = store(connected_components(similar_links(shared_profiles(texts.select("key", "text"))))
                   .withColumnRenamed("node", "key"))
    return store(texts.mapInArrow(_size_rows, "doc_id long, row_key long, key long, n_shingles long")
                 .join(small_side(groups), "key", "left")
                 .select("doc_id", "row_key", "n_shingles", F.coalesce("component", "key").alias("class")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link at a similarity of 0.75 or more; the component is the
    smallest doc_id reachable over links.  Equal texts link if they hold a
    word.  A null, empty or blank text has no shingles and its own doc_id as
    component.  Rows with a null doc_id are kept with what their text has; a
    component takes its id from rows that have one.  Repeated rows stay
    repeated.  Further columns are ignored.
    """
    sized = _text_classes(docs)
    least = sized.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("class", "least")
    return sized.join(least, "class", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns; of near duplicates only one row, with the smallest doc_id (null last).

    Of identical rows one stays.  Other texts without words are no duplicates
    and stay too.
    """
    rows = _text_classes(docs).select("doc_id", "row_key", F.when(F.col("n_shingles") > 0, F.col("class"))
                                      .otherwise(F.col("row_key")).alias("class"))
    first = rows.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")).alias("first"),
        F.count(F.lit(1)).alias("n")).where("n > 1").select("class", F.col("first.row_key").alias("first"))
    several = store(rows.join(first, "class").groupBy("row_key", (F.col("row_key") == F.col("first")).alias("stays"))
                    .agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR NOT stays"))
    # Only rows that stay and are repeated have to meet by their key.
    repeated = store(several.where("stays").select(F.col("row_key").alias("_row_key")))
    once = docs.withColumn("_row_key", row_key()).join(small_side(repeated), "_row_key", "left_semi") \
        .dropDuplicates(["_row_key"]).select(*docs.columns)
    return without(docs, several.select("row_key")).unionAll(once)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document in ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop("row_key")

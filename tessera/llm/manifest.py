"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Documents of one source are the leaves of its tree, in the order of their ids;
the sources' roots are the leaves of the last tree.  Nothing is sorted to find
a leaf's place.  Per source, the ids form a compressed bitmap: 64-bit words,
of which only those with a bit set exist, and a directory of how many rows
come before each word.  A row's place is that number plus the bits below its
own.  Whoever knows the places can gather equal runs of leaves in arrays and
hash several levels of the tree inside each array, so even billions of leaves
need only a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import store
from tessera.operators.ordering import add_row_index

# Neighbouring nodes that become one, and levels that are hashed inside one array.
FAN = 3
LEVELS = 6
RUN = FAN ** LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# Words of the bitmap whose rows are summed up together in the first step of the directory.
_WORDS = 512
_LOWEST = -2 ** 63


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts written one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(**changed: Column) -> Column:
    """Digest of a document's ``FIELDS``, each with its length in bytes; a null differs from any text.

    ``changed`` puts another column in the place of a field.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts])


def _directory(ids: DataFrame) -> DataFrame:
    """(tree, word, bits, repeats, before) from (tree, word, bit, n): each word of the bitmaps with its place.

    ``repeats`` names the bits that stand for several rows, with the number of further ones.
    """
    words = store(ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeats"))
        .withColumn("part", F.expr(f"floor(word / {_WORDS}D)")))
    parts = words.groupBy("tree", "part").agg(F.sum("n").alias("in_part")) \
        .withColumn("before_part", F.sum("in_part").over(Window.partitionBy("tree").orderBy("part")) - F.col("in_part"))
    inside = F.sum("n").over(Window.partitionBy("tree", "part").orderBy("word")) - F.col("n")
    return words.withColumn("inside", inside).join(parts, ["tree", "part"]) \
        .select("tree", "word", "bits", "repeats", (F.col("before_part") + F.col("inside")).alias("before"))


def with_slots(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the place among the rows of a tree by doc_id, to a stored table (tree, doc_id, leaf, row).

    Null ids come first.  Only rows that share their id are sorted, by their
    leaf and at last by ``row``, which tells equal rows apart.
    """
    rows = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(_LOWEST))) \
        .withColumn("bit", F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int"))
    ids = rows.groupBy("tree", "word", "bit").agg(F.count(F.lit(1)).alias("n"))
    placed = rows.join(_directory(ids), ["tree", "word"]).withColumn("slot", F.expr(
        "before + bit_count(bits & ~shiftleft(-1L, bit))"
        " + aggregate(filter(repeats, r -> r.bit < bit), 0L, (sum, r) -> sum + r.more)")) \
        .withColumn("repeated", F.expr("exists(repeats, r -> r.bit = bit)")).select(*leaves.columns, "slot", "repeated")
    placed = store(placed)
    repeated = store(add_row_index(placed.where("repeated"), [F.col(c) for c in ("tree", "slot", "leaf", "row")]))
    firsts = repeated.groupBy("tree", "slot").agg(F.min("position").alias("first"))
    return placed.where("NOT repeated").drop("repeated").unionByName(
        repeated.join(firsts, ["tree", "slot"]).withColumn("slot", F.expr("slot + position - first"))
        .select(*leaves.columns, "slot"))


def _hash_runs(nodes: DataFrame) -> DataFrame:
    """Gather nodes (tree, levels, slot, digest, ...) in arrays and hash up to ``LEVELS`` levels in each.

    ``levels`` is what is left to the root of the tree.  In the result,
    ``hashed`` holds the digests of each level, from the given nodes on.
    """
    others = [name for name in nodes.columns if name not in ("tree", "levels")]
    joined = "sha2(CAST(array_join(slice(last, CAST({fan} * i + 1 AS INT), {fan}), '') AS BINARY), 256)"
    return store(nodes.groupBy("tree", "levels", F.expr(f"slot div {RUN}").alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("slot", *[name for name in others if name != "slot"]))).alias("nodes"))
        .withColumn("hashed", F.expr(f"""aggregate(
            slice(sequence(1, {LEVELS}), 1, least(levels, {LEVELS})), array(nodes.digest),
            (done, k) -> concat(done, transform(array(element_at(done, -1)), last ->
                transform(sequence(0, (size(last) - 1) div {FAN}), i -> {joined.format(fan=FAN)}))))""")))


def _steps(runs: DataFrame) -> DataFrame:
    """One row for each node of the runs, its ``path`` prolonged by the siblings it meets inside the run."""
    place = f"(i div CAST(pow({FAN}, k) AS INT))"
    return runs.select("*", F.explode(F.expr(f"""transform(nodes, (node, i) -> struct(node, concat(
        transform(slice(hashed, 1, size(hashed) - 1), (level, k) -> struct(
            array_join(slice(level, CAST({place} - {place} % {FAN} + 1 AS INT), CAST({place} % {FAN} AS INT)), '')
                AS before,
            array_join(slice(level, CAST({place} + 2 AS INT), CAST({FAN} - 1 - {place} % {FAN} AS INT)), '')
                AS after)), path) AS path))""")).alias("step")) \
        .select("tree", "subroot", "root", "step.node.*", "step.path")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Hash trees of leaves (tree, slot, digest, ...) up to their roots; one stored table of runs for each round."""
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    powers = F.array(*[F.lit(FAN ** k) for k in range(39)])
    sizes = store(sizes.withColumn("levels", F.size(F.filter(powers, lambda p: p < F.col("n")))))
    left = sizes.agg(F.max("levels")).first()[0] or 0
    rounds = [_hash_runs(leaves.join(sizes.select("tree", "levels"), "tree"))]
    while left > LEVELS:
        left -= LEVELS
        rounds.append(_hash_runs(_tops(rounds[-1]).select("tree", F.greatest(F.col("levels") - LEVELS, F.lit(0))
                                                          .alias("levels"), F.col("run").alias("slot"), "digest")))
    return rounds


def _tops(runs: DataFrame) -> DataFrame:
    return runs.withColumn("digest", F.expr("element_at(hashed, -1)[0]"))


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its whole path; ``roots`` (tree, subroot, root, path) tells how each tree goes on above."""
    rows = _steps(rounds[-1].join(roots, "tree"))
    for runs in rounds[-2::-1]:
        rows = _steps(runs.join(rows.select("tree", F.col("slot").alias("run"), "subroot", "root", "path"),
                                ["tree", "run"]))
    return rows


def with_proofs(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, now, subroot, root, path) for every row of ``leaves`` (doc_id, source, leaf, now).

    ``leaf`` is the digest on record and ``now`` any digest to be checked
    against it.  Sources are ordered bytewise, a null one first; within a
    source rows are ordered by doc_id, a null one first, and rows of one id by
    leaf.  Repeated rows each have a leaf of their own.  An empty table gives
    an empty result.
    """
    # A letter before each source keeps the order and lets a null be an ordinary key.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    rows = store(leaves.select(tree.alias("tree"), "doc_id", "leaf", "now")
                 .withColumn("row", F.monotonically_increasing_id()))
    rounds = _grow(with_slots(rows).withColumnRenamed("leaf", "digest"))
    subroots = add_row_index(_tops(rounds[-1]).select("tree", "digest"), [F.col("tree")], name="slot")
    above = _grow(store(subroots.select(F.lit("").alias("tree"), "slot", "digest", F.col("tree").alias("of"))))
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    last = _tops(above[-1]).select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                                   nothing.alias("path"))
    roots = store(_descend(above, last).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"),
                                               "root", "path"))
    return _descend(rounds, roots).select("doc_id", F.col("digest").alias("leaf"), "now", "subroot", "root", "path")


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's only for the leaf on record."""
    return F.expr(f"aggregate({path}, {leaf}, (below, s) -> "
                  "sha2(CAST(concat(s.before, below, s.after) AS BINARY), 256))")


def proof_digest(path: str = "path") -> Column:
    """One digest for all siblings on a path."""
    return digest(F.expr(f"array_join(transform({path}, s -> concat(s.before, s.after)), '')"))

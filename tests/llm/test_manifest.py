"""The manifest against trees hashed one after the other in plain Python; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import RUN, folded_root, proof_digest, record_digest, with_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                       for v in (doc_id, source, lang, n_chars, text)))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings in order as one text."""
    proofs, place = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        for k, p in enumerate(place):
            run = p // 3 * 3
            proofs[k] += "".join(leaves[run:p] + leaves[p + 1:run + 3])
        leaves, place = [sha("".join(leaves[i:i + 3])) for i in range(0, len(leaves), 3)], [p // 3 for p in place]
    return leaves[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([x[2] for x in sorted(sources[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted((x[2], trees[name][0], root, sha(proof + above[k]))
                  for k, name in enumerate(names) for x, proof in zip(sorted(sources[name]), trees[name][1]))


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [(rng.randrange(-40_000, 10 ** 6) * 3, f"Text {k}\nß", "en", "big", k, "x", "y") for k in range(2 * RUN + 5)]
    rows += [(k, None, None, "ü", None, None, None) for k in range(62, 67)]
    # Repeated rows, ids and nulls.
    return rows + [rows[0], rows[0], (rows[1][0], "other text", None, "big", 1, "x", "y"), (7, "", "de", None, 0, "", ""),
                   *[(None, f"without id {k % 3}", "en", "big", 1, "x", "y") for k in range(9)],
                   (None, None, None, None, None, None, None), (1, "alone", "en", "", 5, "x", "y")]


def test_all_roots_and_proofs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = docs.select("doc_id", "source", record_digest().alias("leaf"),
                         record_digest(text=F.replace("text", F.lit("\n"), F.lit(""))).alias("now"))
    found = with_proofs(leaves).select("leaf", "subroot", "root", proof_digest().alias("proof"), "now",
                                       folded_root("leaf").alias("same"), folded_root("now").alias("changed")).collect()
    assert sorted(tuple(row)[:4] for row in found) == expected(rows)
    assert all(row.same == row.root and (row.changed == row.root) == (row.now == row.leaf) for row in found)
    assert sum(row.now != row.leaf for row in found) == 2 * RUN + 7


@pytest.mark.parametrize("rows", [[], made_up_rows()[:1]])
def test_empty_and_single(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", record_digest().alias("leaf"))
    found = with_proofs(leaves.withColumn("now", F.col("leaf"))).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in found] == [(leaf(r), leaf(r), leaf(r), []) for r in rows]

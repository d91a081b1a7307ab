"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and gives the documents that the next
one works on; the last gives the packing.  ``run`` stores every stage's result
as Parquet, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import keep_one_of_each_group
from tessera.llm.neighbour_votes import fit_votes, held_out, keep_likely_good, quality_labels
from tessera.llm.packing import packed_documents
from tessera.llm.quality_rules import keep_good_documents
from tessera.llm.sentence_spans import remove_repeated_passages
from tessera.llm.tables import read_table
from tessera.session import new_run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or unusual for their language and source."""
    return keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts most like those labelled as poor.

    It learns from the labelled texts of the whole ``documents`` table, as the
    stage before has removed most of the poor ones from ``docs``.
    """
    model = fit_votes(read_table(spark, folder, "documents"), quality_labels(spark, folder).where(~held_out()))
    return keep_likely_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of a fixed length."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, target = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Each text is measured once.  Per language and source, quantile sketches of the
measures give the range that is usual there; a text far outside that range is
rejected.  Sketches merge, so a source of any size is summed up where its rows
lie, and the fewer texts a source has, the more its language counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, row_key, store, without

WORD = r"[^\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A text is rejected where a measure lies above the upper quartile by more than
# SPREADS times the distance between the quartiles, and by the margin at least.
SPREADS = 3.0
# Unusual texts may be most of a source and move its upper quartile, so the lowest
# quarter of the texts bounds the threshold: the distance from the first tenth to
# the lower quartile, so many times, reaches beyond the range of any usual spread.
LOW_SPREADS = 25.0
# Word lengths differ most between languages and sources, so there the quartile decides.
MARGINS = {"symbols_per_word": 0.1, "repeated_lines": 0.5, "chars_per_word": 2.0}
# Sources with fewer texts than this are judged in part by their whole language.
MIN_TEXTS = 200

# Words of all three-word windows that occur twice or more.  ``hashes`` holds one
# hash per window; only texts with a repeat pay for sorting theirs by value.
_REPEATED_WORDS = """
CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE
  transform(
    array(sort_array(transform(hashes, (h, i) -> struct(h, i)))),
    w -> aggregate(
      sort_array(transform(
        filter(w, (x, k) -> x.h <=> get(w, k - 1).h OR x.h <=> get(w, k + 1).h), x -> x.i)),
      struct(0L AS n, 0 AS upto),
      (a, i) -> struct(a.n + 3 - greatest(0, a.upto - i) AS n, i + 3 AS upto),
      a -> a.n))[0]
END"""


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole text; a null text counts as empty."""
    lines = "filter(split(text, '\\n'), x -> x RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')"
    return docs.withColumn("_words", F.expr(f"regexp_extract_all(coalesce(text, ''), '{WORD}', 0)")) \
        .withColumn("_lines", F.coalesce(F.expr(lines), F.array().cast("array<string>"))) \
        .withColumn("hashes", F.expr(
            "transform(slice(_words, 3, greatest(0, size(_words) - 2)), "
            "(c, i) -> xxhash64(get(_words, i), get(_words, i + 1), c))")) \
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(_REPEATED_WORDS)}) \
        .drop("_words", "_lines", "hashes")


def thresholds(measured: DataFrame) -> DataFrame:
    """(lang, source, most_<measure>): the highest value still accepted in each language and source.

    Texts that fail the base rules say nothing about what is usual; a source
    that has no others has no row.
    """
    def highest(sketch, margin):
        least, low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.25, 0.75))
        return F.least(high + F.greatest(F.lit(margin), SPREADS * (high - low)),
                       low + F.greatest(F.lit(margin), LOW_SPREADS * (low - least)))

    def blended(name, margin):
        own, whole = highest(F.col(name), margin), highest(F.col(f"all_{name}"), margin)
        return F.when(F.col("texts") < MIN_TEXTS, whole + F.col("texts") / MIN_TEXTS * (own - whole)).otherwise(own)

    sketches = store(measured.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(name).alias(name) for name in MARGINS]))
    by_lang = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MARGINS])
    return sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", *[
        blended(name, margin).alias(f"most_{name}") for name, margin in MARGINS.items()])


def judge(docs: DataFrame) -> DataFrame:
    """The counts of every row of ``docs`` (doc_id, text, lang, source) with ``base_failed`` and ``kept``.

    A text fails the base rules with under 50 words, or if more than half of
    its words lie in repeated windows of three; null, empty and blank texts do.
    The others are kept unless a measure is above the threshold of their language
    and source, where a null names a group of its own.  Repeated rows are
    judged alike and stay repeated; further columns are ignored.
    """
    counts = store(measure(docs.select("doc_id", "text", "lang", "source", row_key().alias("row_key")))
                   .drop("text").withColumns({
                       "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
                       "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                       "chars_per_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
                       "base_failed": (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))}))
    limits = thresholds(counts).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for name in MARGINS:
        usual &= F.col(name) <= F.col(f"most_{name}")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counts.join(limits, same, "left") \
        .withColumn("kept", ~F.col("base_failed") & usual) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "row_key")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the rows that ``judge`` rejects."""
    return without(docs, store(judge(docs).where("NOT kept").select("row_key").distinct()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document in ``documents``."""
    return judge(read_table(spark, folder, "documents")).drop("row_key")

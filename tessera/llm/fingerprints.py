"""Document fingerprints that keep a fixed share of all shingle hashes.

Because every text keeps exactly the hashes below one threshold, fingerprints
of any two texts are samples of their shingle sets by the same rule.  Their
overlap estimates how far the smaller text is contained in the larger one,
however unequal they are, and the union of two fingerprints is the
fingerprint of both texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Hashes are kept below this share of their range.  With half of them, a text of
# a dozen shingles almost surely keeps some that a longer text can share.
FRACTION = 1 / 2

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\\x20\\x09-\\x0D]+', 0)"
_SHINGLES = "xxhash64(get(w, i), get(w, i + 1), get(w, i + 2), get(w, i + 3), x)"


def sketch(text: str) -> Column:
    """Ascending kept hashes of the column ``text``, as distances from the lowest hash.

    A text with fewer than five words has one shingle, all its words.  A text
    whose hashes all lie above the threshold keeps its lowest one, so only a
    text without words (or a null) has an empty sketch.
    """
    rest = SHINGLE_WORDS - 1
    limit = int(-2 ** 63 + FRACTION * 2 ** 64)
    return F.expr(f"""transform(transform(array({_WORDS.format(text=text)}), w ->
        CASE WHEN size(w) = 0 THEN array()
             WHEN size(w) <= {rest} THEN array(xxhash64(w))
             ELSE transform(slice(w, {rest + 1}, size(w)), (x, i) -> {_SHINGLES}) END),
        h -> CASE WHEN exists(h, x -> x < {limit}L)
                  THEN sort_array(array_distinct(filter(h, x -> x < {limit}L)))
                  ELSE filter(array(array_min(h)), x -> x IS NOT NULL) END)[0]""")


def fingerprint(hashes: str) -> Column:
    """A sketch column as text: its hashes in hexadecimal, joined by commas."""
    return F.expr(f"array_join(transform({hashes}, x -> hex(x)), ',')")


def likeness(one: str, other: str) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too.

    1 for two texts without words, 0 if only one of them has none.
    """
    return F.expr(f"""CASE WHEN size({one}) = 0 AND size({other}) = 0 THEN 1D
        WHEN size({one}) = 0 OR size({other}) = 0 THEN 0D
        ELSE size(array_intersect({one}, {other})) / least(size({one}), size({other})) END""")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, sketch, fingerprint) of every row of ``docs`` (doc_id, text).

    Equal texts have equal fingerprints; repeated rows stay repeated, and
    other columns are ignored.
    """
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       sketch("text").alias("sketch")).withColumn("fingerprint", fingerprint("sketch"))

"""Remove passages that repeat across documents, by spans of consecutive sentences.

Every run of consecutive sentences that is just long enough is hashed, from
each sentence onwards and from each sentence back.  The first place of a run,
by doc_id and position, stays; sentences in any later place of it are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, row_key
from tessera.llm.word_hashes import Words, find_words, mix, text_slices

# A run has at least this many words and two sentences; a single sentence is
# a run of its own from twice as many words on.
MIN_WORDS = 20

_STOPS = np.isin(np.arange(256), list(b".!?"))
_FACTOR = 0xD1342543DE82EF95
_INVERSE = pow(_FACTOR, -1, 2 ** 64)


def _capital(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a word begins with a Latin, Greek or Cyrillic capital letter."""
    lead = raw[starts].astype(np.int64)
    point = ((lead & 31) << 6) | (raw[np.minimum(starts + 1, len(raw) - 1)] & 63)
    wide = (lead >= 0xC3) & (lead <= 0xD0) & (((point >= 0xC0) & (point <= 0xDE)) | ((point >= 0x391) & (point <= 0x3A9))
                                             | ((point >= 0x400) & (point <= 0x42F)))
    return ((lead >= 65) & (lead <= 90)) | wide


def sentence_starts(words: Words) -> np.ndarray:
    """The words that open a sentence, and the number of words at the end.

    A sentence opens after a full stop, question or exclamation mark, on a new
    line, and where a capital follows a word in small letters: pasted passages
    often begin in the middle of a sentence.
    """
    _, starts, ends, bounds, raw = words
    if not len(starts):
        return np.zeros(1, np.int64)
    lines = np.cumsum(raw == 10)
    capital = _capital(raw, starts)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = _STOPS[raw[ends[:-1] - 1]] | (lines[starts[1:]] != lines[starts[:-1]]) | (capital[1:] & ~capital[:-1])
    opens[bounds[:-1][bounds[:-1] < len(starts)]] = True
    return np.append(np.flatnonzero(opens), len(starts))


def sentence_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first sentence in the row, number of sentences and hash of every run."""
    first = sentence_starts(words)
    last = len(first) - 1
    rows = np.searchsorted(words.bounds, first[:-1], "right") - 1
    ahead = np.maximum(np.searchsorted(first, first[:-1] + MIN_WORDS), np.arange(last) + 2)
    back = np.minimum(np.searchsorted(first, first[1:] - MIN_WORDS, "right") - 1, np.arange(last) - 1)
    alone = np.flatnonzero(np.diff(first) >= 2 * MIN_WORDS)
    runs = np.concatenate([np.stack([np.arange(last), ahead]), np.stack([back, np.arange(last) + 1]),
                           np.stack([alone, alone + 1])], axis=1)
    runs = runs[:, (runs[0] >= 0) & (runs[1] <= last)]
    runs = np.unique(runs[:, rows[runs[0]] == rows[runs[1] - 1]], axis=1)
    powers = np.multiply.accumulate(np.full(len(words.hashes) + 1, _FACTOR, np.uint64))
    undo = np.multiply.accumulate(np.full(len(words.hashes) + 1, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:-1], dtype=np.uint64)])
    begin, end = first[runs[0]], first[runs[1]]
    hashes = mix((sums[end] - sums[begin]) * undo[begin] + (end - begin).astype(np.uint64))
    row = rows[runs[0]]
    return row, runs[0] - np.searchsorted(first, words.bounds[row]), runs[1] - runs[0], hashes.view(np.int64)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (span, doc_id, row_key, start, sentences, later).

    Of the places of a run in one slice only the first can be the first of
    all, so a run that fills a source is sent on once for each slice.  The
    others are ``later`` ones already and need no comparison.  Repeated rows
    are one document, whose places are sent on once.
    """
    for batch in batches:
        for begin, stop in text_slices(batch["text"]):
            row, start, count, span = sentence_runs(find_words(batch["text"][begin:stop]))
            ids = batch["doc_id"][begin:stop]
            known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()[row]
            keys = batch["row_key"][begin:stop].to_numpy()[row]
            order = np.lexsort((start, keys, known, span))
            place = np.stack([span[order], keys[order], start[order]])
            order = order[np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))[:len(order)]]
            row, start, count, span, keys = (x[order] for x in (row, start, count, span, keys))
            later = np.zeros(len(span), dtype=bool)
            later[1:] = span[1:] == span[:-1]
            yield pa.record_batch({
                "span": np.where(later, keys, span), "doc_id": ids.take(pa.array(row)), "row_key": keys,
                "start": start.astype(np.int32), "sentences": count.astype(np.int32), "later": pa.array(later)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row_key, spans): for each row, the runs that also stand at an earlier place."""
    runs = docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        _run_rows, "span long, doc_id long, row_key long, start int, sentences int, later boolean")
    # Rows alike in doc_id and text are one document here.
    return runs.selectExpr(
        "*", "min(if(later, null, struct(doc_id, row_key, start))) OVER (PARTITION BY span) AS first") \
        .where("later OR struct(doc_id, row_key, start) > first") \
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "sentences")).alias("spans"))


def _cut_sentences(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the sentences that their spans cover, white space after them included."""
    out = texts.to_pylist()
    touched = [i for i, own in enumerate(spans.is_valid().to_pylist()) if own]
    for i in touched:
        words = find_words(texts[i:i + 1])
        first = sentence_starts(words)
        edges = np.append(words.starts[first[:-1]], len(words.raw))
        gone = np.zeros(len(edges), np.int32)
        for span in spans[i].as_py():
            gone[span["start"]] += 1
            gone[span["start"] + span["sentences"]] -= 1
        gone = np.cumsum(gone) > 0
        raw = words.raw.tobytes()
        out[i] = (raw[:edges[0]] + b"".join(
            raw[a:b] for a, b, cut in zip(edges, edges[1:], gone) if not cut)).decode()
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, their ``text`` without passages that stand at an earlier place.

    Earlier means a smaller doc_id (null first), then a place further up in the
    same text.  A document that only repeats others is left with an empty text;
    null, empty and short texts stay as they are, and so do repeated rows.
    ``n_removed_spans`` counts the runs found.
    """
    cut = F.arrow_udf(_cut_sentences, "string")
    spans = repeated_spans(docs).withColumnRenamed("row_key", "_row_key")
    return docs.drop("n_removed_spans").withColumn("_row_key", row_key()).join(spans, "_row_key", "left") \
        .withColumn("text", cut("text", "spans")) \
        .withColumn("n_removed_spans", F.coalesce(F.size("spans"), F.lit(0))).drop("_row_key", "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with every repeated passage kept in its first place only."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))

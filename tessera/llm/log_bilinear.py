"""A log-bilinear language model and the log-probability that it gives to texts.

Every word stands for one of a fixed number of outputs: a frequent word is one
by itself, the others share outputs by their last two bytes, which tell
languages and endings apart.  The model weighs the vectors of the last few
outputs and compares the sum with the vector of each possible next one.  It is
trained by noise-contrastive estimation; when it scores, the products with all
outputs are formed, so its probabilities sum to one.  Within a shared output
a word has its share by count, and all unseen words together that of a tenth
of an occurrence.

Training reads all texts where they lie: every task improves its own copy of
the model, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, store
from tessera.llm.word_hashes import find_words, text_slices

# Outputs: the most frequent words, then the groups of all others.
FREQUENT = 128
ENDINGS = 128
OUTPUTS = FREQUENT + ENDINGS
# The most words whose counts go to every task, 16 bytes each; counts of all others are joined.
COUNTED = 1 << 17
DIRECTIONS = 16
CONTEXT = 5
NOISE = 64
RATE = 0.05
# About so many texts give the start that all tasks share.
FIRST_TEXTS = 1000
UNSEEN = 0.1

# The token after the last word of a text; no word has this hash.
END = np.uint64(0)
_BLOCK = 2048
# Scores beyond this are cut, so that their exponentials stay finite.
_HIGHEST = 60


class Tokens(NamedTuple):
    """The words of some texts, each text followed by its end."""

    words: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    hashes, _, ends, bounds, raw = find_words(texts)
    last = raw[ends - 1].astype(np.uint32)
    # A word of one byte is told apart from the others by a zero before it.
    before = np.where(np.diff(ends, prepend=0) > 1, raw[np.maximum(ends - 2, 0)], 0).astype(np.uint32)
    endings = ((last << np.uint32(8) | before) * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(ENDINGS)
    stops = bounds[1:]
    return Tokens(np.insert(hashes, stops, END), np.insert(endings.astype(np.int32), stops, 0),
                  bounds + np.arange(len(bounds)))


class Counts(NamedTuple):
    """What all training texts hold: totals, the most frequent words in order of hash, and the groups' sizes."""

    total: int
    distinct: int
    words: np.ndarray
    times: np.ndarray
    outputs: np.ndarray       # -1 for a word that shares its output
    group_times: np.ndarray   # occurrences of the words of each group
    group_words: np.ndarray   # how many different ones

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's output, and how often it is known to occur (-1: not among the counted words)."""
        if not len(self.words):
            return FREQUENT + tokens.endings, np.full(len(tokens.words), -1)
        place = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        found = self.words[place] == tokens.words
        own = np.where(found, self.outputs[place], -1)
        return np.where(own >= 0, own, FREQUENT + tokens.endings), np.where(found, self.times[place], -1)

    def shares(self) -> np.ndarray:
        """The share of every output among all tokens, with room for unseen ones."""
        times = np.concatenate([np.zeros(FREQUENT), self.group_times]) + UNSEEN
        times[self.outputs[self.outputs >= 0]] += self.times[self.outputs >= 0]
        return times / times.sum()


class LogBilinear:
    """The parameters, and the steps that read or improve them."""

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None):
        self.shares = shares
        if values is None:
            rng = np.random.default_rng(1)
            values = np.concatenate([rng.normal(0, 0.1, 2 * OUTPUTS * DIRECTIONS), np.full(CONTEXT * DIRECTIONS, 0.5),
                                     np.log(shares)])
        self.values = values.astype(np.float32)
        size = OUTPUTS * DIRECTIONS
        self.inputs, self.targets = (self.values[k * size:(k + 1) * size].reshape(OUTPUTS, -1) for k in (0, 1))
        self.weights = self.values[2 * size:-OUTPUTS].reshape(CONTEXT, DIRECTIONS)
        self.bias = self.values[-OUTPUTS:]

    def expected(self, seen: np.ndarray) -> np.ndarray:
        """For each place from ``CONTEXT`` on, the vector that its context asks for."""
        stop = len(seen) - 1
        return sum(self.weights[j] * seen[CONTEXT - 1 - j:stop - j] for j in range(CONTEXT))

    def log_probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Natural log-probability of each output from place ``CONTEXT`` on, given those before it."""
        found, ones, room = [], np.ones(OUTPUTS, np.float32), np.empty((_BLOCK, OUTPUTS), np.float32)
        for start in range(CONTEXT, len(outputs), _BLOCK):
            part = outputs[start - CONTEXT:start + _BLOCK]
            scores = np.matmul(self.expected(self.inputs[part]), self.targets.T, out=room[:len(part) - CONTEXT])
            scores += self.bias
            np.clip(scores, -_HIGHEST, _HIGHEST, out=scores)
            own = scores[np.arange(len(scores)), part[CONTEXT:]]
            found.append(own - np.log(np.exp(scores, out=scores) @ ones))
        return np.concatenate(found) if found else np.zeros(0, np.float32)


class Training:
    """Noise-contrastive steps on a private copy of a model."""

    def __init__(self, model: LogBilinear, seed: int = 1):
        self.model = LogBilinear(model.shares, model.values.copy())
        self.steps = np.full(len(model.values), 1e-2, np.float32)
        self.tokens = 0
        self.marks = np.zeros((_BLOCK + CONTEXT, OUTPUTS), np.float32)
        self.rng = np.random.default_rng(seed)
        self.upto = np.cumsum(model.shares)
        self.noise_level = np.log(NOISE * model.shares).astype(np.float32)

    def learn(self, outputs: np.ndarray, counts: np.ndarray) -> None:
        """Make a step for each block of ``outputs``; only places marked in ``counts`` are predicted."""
        for start in range(CONTEXT, len(outputs), _BLOCK):
            self._step(outputs[start - CONTEXT:start + _BLOCK], counts[start:start + _BLOCK])
        self.tokens += int(counts.sum())

    def _step(self, part: np.ndarray, counts: np.ndarray) -> None:
        model, target = self.model, part[CONTEXT:]
        noise = np.minimum(np.searchsorted(self.upto, self.rng.random(NOISE)), OUTPUTS - 1)
        level = model.bias - self.noise_level
        seen = model.inputs[part]
        asked = model.expected(seen)
        true, false = model.targets[target], model.targets[noise]
        pull = counts / (1 + np.exp((asked * true).sum(axis=1) + level[target]))
        push = counts[:, None] / (1 + np.exp(-(asked @ false.T + level[noise])))
        back = pull[:, None] * true - push @ false

        slope = np.zeros_like(model.values)
        parts = LogBilinear(model.shares, slope)
        inputs = np.zeros_like(seen)
        stop = len(part) - 1
        for j in range(CONTEXT):
            place = slice(CONTEXT - 1 - j, stop - j)
            inputs[place] += model.weights[j] * back
            parts.weights[j] = (back * seen[place]).sum(axis=0)
        rows = np.arange(len(part))
        marks = self.marks[:len(part)]
        marks[rows, part] = 1
        parts.inputs[:] = marks.T @ inputs
        parts.targets[:] = marks[CONTEXT:].T @ (pull[:, None] * asked)
        marks[rows, part] = 0
        np.subtract.at(parts.targets, noise, push.T @ asked)
        parts.bias[:] = np.bincount(target, pull, OUTPUTS) - np.bincount(noise, push.sum(axis=0), OUTPUTS)
        slope = parts.values
        self.steps += slope * slope
        model.values += RATE * slope / np.sqrt(self.steps)


class LanguageModel(NamedTuple):
    """A trained model with the counts it rests on; ``times`` is the stored table (word, ending, n) of all counts."""

    counts: Counts
    model: LogBilinear
    times: DataFrame


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            tokens = tokens_of(batch["text"][start:stop])
            words, first, n = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "ending": tokens.endings[first], "n": n})


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word occurs in ``texts`` (text), by its hash; texts' ends count too."""
    return store(texts.select("text").mapInArrow(_word_rows, "word long, ending int, n long")
                 .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def summarise(times: DataFrame) -> Counts:
    """The bounded part of a stored table of word counts that every task needs.

    The counted words are all those that are frequent enough, with the lowest
    step of frequency at which they are no more than ``COUNTED``.
    """
    step = F.floor(4 * F.log2("n")).alias("step")
    sizes = times.groupBy(step).count().orderBy(F.desc("step")).collect()
    lowest = min((row.step for row, upto in zip(sizes, np.cumsum([row["count"] for row in sizes])) if upto <= COUNTED),
                 default=None)
    top = times.where(step >= lowest if lowest is not None else F.lit(False)).toPandas() \
        .sort_values(["n", "word"], ascending=[False, True])
    top["output"] = np.where(np.arange(len(top)) < FREQUENT, np.arange(len(top)), -1)
    groups = times.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    group_times, group_words = (np.bincount(groups.ending, groups[name], ENDINGS).astype(np.int64)
                                for name in ("n", "words"))
    own = top[top.output >= 0]
    top = top.assign(word=top.word.to_numpy().view(np.uint64)).sort_values("word")
    return Counts(int(group_times.sum()), int(group_words.sum()), top.word.to_numpy(), top.n.to_numpy(),
                  top.output.to_numpy(), group_times - np.bincount(own.ending, own.n, ENDINGS).astype(np.int64),
                  group_words - np.bincount(own.ending, minlength=ENDINGS))


def _padded_outputs(counts: Counts, tokens: Tokens, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs with ends before each text, so that no text sees another; and the places of the real tokens."""
    texts = len(tokens.bounds) - 1
    place = np.arange(len(outputs)) + CONTEXT * np.repeat(np.arange(1, texts + 1), np.diff(tokens.bounds))
    end, _ = counts.look_up(Tokens(np.array([END]), np.array([0]), np.array([0, 1])))
    padded = np.full(len(outputs) + CONTEXT * texts, end[0])
    padded[place] = outputs
    return padded, place


def _improve(training: Training, counts: Counts, texts: pa.Array) -> None:
    for start, stop in text_slices(texts):
        tokens = tokens_of(texts[start:stop])
        outputs, place = _padded_outputs(counts, tokens, counts.look_up(tokens)[0])
        real = np.zeros(len(outputs), np.float32)
        real[place] = 1
        training.learn(outputs, real)


def _trained_rows(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The parameters that a task arrives at, each weighted by the tokens it has read."""
    counts, model = shared.value
    training = Training(model)
    for batch in batches:
        _improve(training, counts, batch["text"])
    if training.tokens:
        values = training.model.values.astype(np.float64)
        yield pa.record_batch({"place": np.arange(len(values), dtype=np.int32), "value": values * training.tokens,
                               "tokens": np.full(len(values), training.tokens)})


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Count and learn from every row of ``texts`` (text); a null text counts as empty.

    A first model from about ``FIRST_TEXTS`` texts is where all tasks begin;
    then each reads its own texts once.  Repeated rows count each time.
    Without any text, all outputs are equally likely.
    """
    times = count_words(texts)
    counts = summarise(times)
    start = Training(LogBilinear(counts.shares()))
    count = times.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 1
    first = texts.select("text").sample(min(1.0, FIRST_TEXTS / count), seed=1).toArrow()["text"]
    _improve(start, counts, first.combine_chunks())
    shared = texts.sparkSession.sparkContext.broadcast((counts, start.model))
    learnt = texts.select("text").mapInArrow(partial(_trained_rows, shared=shared),
                                             "place int, value double, tokens long") \
        .groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).orderBy("place").toPandas()
    values = learnt.value.to_numpy() if len(learnt) else start.model.values
    return LanguageModel(counts, LogBilinear(counts.shares(), values), times)


def _scored_rows(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Per text, what its counted words give; ``rest`` holds the other words, whose counts are still to be joined."""
    counts, model = shared.value
    group = np.log10(counts.group_times + UNSEEN * (counts.group_words + 1))
    base = np.log10(counts.total + UNSEEN * (counts.distinct + 1))
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            tokens = tokens_of(batch["text"][start:stop])
            outputs, times = counts.look_up(tokens)
            padded, place = _padded_outputs(counts, tokens, outputs)
            score = model.log_probabilities(padded)[place - CONTEXT] / np.log(10)
            amount = np.log10(np.maximum(times, 0) + UNSEEN)
            amount[times < 0] = 0
            shared_output = outputs >= FREQUENT
            score[shared_output] += (amount - group[outputs - FREQUENT])[shared_output]
            rest = times < 0
            firsts = tokens.bounds[:-1]
            ends = np.concatenate([[0], np.cumsum(rest)])[tokens.bounds]
            yield pa.record_batch(
                {name: batch[name][start:stop] for name in batch.schema.names if name != "text"} | {
                    "n_tokens": np.diff(tokens.bounds),
                    "n_known": np.add.reduceat((times > 0).astype(np.int64), firsts),
                    "base_score": np.add.reduceat(amount - base, firsts),
                    "score": np.add.reduceat(score.astype(np.float64), firsts),
                    "rest": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.words[rest].view(np.int64))})


def score_texts(docs: DataFrame, fitted: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Scores are log10 probabilities of the whole text with its end: by the
    model, and by smoothed word counts alone.  A null or blank text is only
    an end.  Repeated rows and null doc_ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((fitted.counts, fitted.model))
    rows = store(docs.select("doc_id", "text").mapInArrow(
        partial(_scored_rows, shared=shared),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    # Words beyond the counted ones are rare, so no task meets a very frequent word.
    late = rows.select("row", F.explode("rest").alias("word")).join(fitted.times, "word", "left").groupBy("row").agg(
        F.count("n").alias("late_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("late"))
    late_score = F.coalesce("late", F.lit(0.0))
    return rows.join(late, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("late_known", F.lit(0))).alias("n_known"),
        F.lit(fitted.counts.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + late_score).alias("base_score"), (F.col("score") + late_score).alias("score"))


def unseen_texts() -> Column:
    """A tenth of the documents, by a checksum of their doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text in ``documents``, learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fitted = fit_language_model(docs.where(~unseen_texts()))
    return score_texts(docs, fitted).withColumn("held_out", unseen_texts()) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

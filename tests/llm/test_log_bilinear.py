"""The language model against plain counts, and on texts it has not seen; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import log_bilinear as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, count: int) -> list[str]:
    """Texts of two languages that share no words."""
    rng = random.Random(seed)
    languages = [["".join(random.Random(f"{k}{letters}").choices(letters, k=5)) for k in range(400)]
                 for letters in ("abcdé", "vwxyz")]
    return [" ".join(rng.choices(languages[k % 2], range(400, 0, -1), k=rng.randint(5, 150))) for k in range(count)]


def tokens(text: str | None) -> list[str | None]:
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n", "A", "a", *made_up_texts(1, 400), "word " * 250_000]


@pytest.fixture(scope="module", params=[lm.COUNTED, 200])
def fitted(spark, texts, request):
    """Once with all words counted in the tasks, once with most of them joined."""
    patch = pytest.MonkeyPatch()
    patch.setattr(lm, "COUNTED", request.param)
    yield lm.fit_language_model(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3))
    patch.undo()


def test_scores_and_counts(spark, texts, fitted):
    counts = Counter(token for text in texts for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    new = [None, "", "Unseen WORDS here", *made_up_texts(2, 60), texts[5], texts[5]]
    rows = [(k if k else None, text, "clash") for k, text in enumerate(new)]
    found = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, rest string").repartition(2),
                           fitted).collect()
    assert len(found) == len(new)
    for row in found:
        own = tokens(new[row.doc_id or 0])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert row.train_tokens == total and row.base_score == pytest.approx(base)
    prose = [row for row in found if row.n_tokens > 5]
    assert sum(row.score for row in prose) > sum(row.base_score for row in prose)
    assert len({row.score for row in found if row.doc_id and row.doc_id >= len(new) - 2}) == 1


def test_probabilities_sum_to_one(fitted):
    context = np.array([3, 200, 5, 7, 130])
    each = [fitted.model.log_probabilities(np.append(context, k))[0] for k in range(lm.OUTPUTS)]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-4)


def test_words_of_a_shared_output_sum_to_one(texts, fitted):
    counts = fitted.counts
    words = pa.array(sorted({t for text in texts for t in tokens(text) if t}))
    found = lm.tokens_of(words)
    outputs, _ = counts.look_up(found)
    real = found.words != lm.END
    own = Counter(t for text in texts for t in tokens(text))
    shared = Counter()
    for word, output in zip(words.to_pylist(), outputs[real].tolist()):
        if output >= lm.FREQUENT:
            shared[output - lm.FREQUENT] += own[word] + lm.UNSEEN
    for group, amount in shared.items():
        assert amount + lm.UNSEEN == pytest.approx(
            counts.group_times[group] + lm.UNSEEN * (counts.group_words[group] + 1))


def test_nothing_to_learn_from(spark):
    fitted = lm.fit_language_model(spark.createDataFrame([], "text string"))
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = lm.score_texts(docs, fitted).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert math.isfinite(row.score)

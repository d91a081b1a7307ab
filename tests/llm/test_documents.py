"""Operators on whole documents, against plain Python versions of the same rules.

The texts are made up for the tests: null, empty, blank, very short, repeated
and near-equal ones stand beside ordinary sentences.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import (components, fingerprints, jaccard_join, kd_shards, neighbour_votes, packing, piece_codec,
                         quality_rules, sentence_spans, token_ids, token_matrices)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, _row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))

    base = prose(120)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split(" "))) for k in range(1, 9)]
    return [None, "", " \t\n", "one", "One", "two words", base, base, base.upper(), *near,
            "same line here\n" * 40, "again " * 90, "# $ | " * 60 + prose(60), prose(3000), "x" * 5000,
            *[prose(rng.randint(1, 200)) for _ in range(40)]]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, "en" if i % 3 else None, f"s{i % 2}", None, "clash", 7)
            for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_docs(spark, rows):
    """Repeated rows and a null doc_id beside the others."""
    return spark.createDataFrame([*rows, rows[6], rows[6], (None, rows[6][1], None, None, None, None, None)], SCHEMA)


def test_components_of_random_links(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        x: root(x) for link in links for x in link if link[0] != link[1]}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets, where, group = {}, defaultdict(list), {row[0]: row[0] for row in rows}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own = sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for other, common in Counter(d for s in own for d in where[s]).items():
            if 100 * common >= 75 * len(own | sets[other]):
                old, new = sorted((group[doc_id], group[other]), reverse=True)
                group = {d: new if g == old else g for d, g in group.items()}
        for shingle in own:
            where[shingle].append(doc_id)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(set(group.values())) < len(group) - 8


def test_one_of_each_group_stays(odd_docs):
    kept = jaccard_join.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert None not in ids and 21 not in ids and ids.count(18) == 1


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    rng = random.Random(3)
    one, two, three = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(80)) for _ in range(3))
    # Near copies under one doc_id, a group without doc_ids, and different texts under one doc_id.
    docs = spark.createDataFrame(
        [(1, one, "a"), (1, one + " end", "b"), (None, two, "c"), (None, two, "d"), (None, two + " end", "e"),
         (5, three, "f"), (5, "short other text", "g"), (7, None, "h"), (7, None, "i"), (8, "", "j"), (9, "", "k")],
        "doc_id long, text string, extra string")
    kept = [(r.doc_id, (r.text or "").removesuffix(" end"))
            for r in jaccard_join.keep_one_of_each_group(docs).collect()]
    assert Counter(kept) == Counter(
        [(1, one), (None, two), (5, three), (5, "short other text"), (7, ""), (8, ""), (9, "")])


def test_packing_is_gapless_lossless_and_tight(docs, rows):
    pieces = packing.pack(packing.token_pieces(docs)).toPandas()
    tokenizer = Tokenizer.from_file(token_ids.vocabulary_path().replace(".tiktoken", ".json"))
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and set(own.length[1:]) <= {2048}
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1


def test_added_tokens_have_their_own_ids():
    # Made-up texts that quote the end mark, whole and cut off.
    encode = token_ids.encoder(token_ids.vocabulary_path())
    tokenizer = Tokenizer.from_file(token_ids.vocabulary_path().replace(".tiktoken", ".json"))
    for text in ("ends <|endoftext|> here", "ends  <|endoftext|>\n<|endoftext|><|endoftext|", "<|endoftext|>", "<|end"):
        ids = np.frombuffer(encode(text), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert (50256 in ids) == ("<|endoftext|>" in text)


def test_run_packing_equals_piece_by_piece_packing():
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 200))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 40) - length)
        assert packing.best_fit_runs(Counter(lengths), 40)[1] == len(rooms)
        assert len(token_matrices.pack_window(lengths, 40)) == len(rooms)


def test_matrices_hold_every_document(docs, rows):
    encode, parts = token_ids.encoder(token_ids.vocabulary_path()), defaultdict(dict)
    for block in token_matrices.token_matrices(docs).collect():
        ids = np.frombuffer(block.input_ids, np.uint16).reshape(block.n_sequences, -1)
        places = np.frombuffer(block.position_ids, np.uint16).reshape(ids.shape)
        for row, (ends, segments) in enumerate(zip(block.cu_seqlens, block.segments)):
            for start, end, segment in zip(ends, ends[1:], segments):
                parts[segment.doc_id][segment.start] = ids[row, start:end].tolist()
                assert places[row, start:end].tolist() == list(range(segment.length))
    for doc_id, text, *_ in rows:
        whole = [i for _, own in sorted(parts[doc_id].items()) for i in own]
        assert whole == np.frombuffer(encode(text or ""), np.uint32).tolist() + [0]


def test_pieces_equal_the_library_and_come_back(docs, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_path())
    found = {r.doc_id: r for r in piece_codec.encode_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].decoded == text
        assert found[doc_id].piece_ids == (None if text is None else model.encode(text))
    codec = piece_codec.codec(piece_codec.model_path())
    for text in ("a▁b", "▁", "   ", " x  y ", "the" * 300):
        assert codec.decode(codec.encode(text)) == text


def test_quality_counts(docs, rows):
    for row in quality_rules.judge(docs).collect():
        text = rows[row.doc_id // 3][1] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_symbols_are_rejected_and_prose_stays(odd_docs):
    kept = {row.doc_id for row in quality_rules.keep_good_documents(odd_docs).collect()}
    assert 18 in kept and None in kept and 19 * 3 not in kept


@pytest.mark.parametrize("size", [100, 1000])
def test_symbols_are_rejected_where_they_are_most_of_a_source(spark, size):
    rng = random.Random(size)

    def text(share):
        return " ".join("#" if rng.random() < share else f"w{rng.randrange(10 ** 6)}" for _ in range(100))

    # Made-up sources: three of five texts are full of symbols; code, where all texts hold some; prose.
    docs = [(k, text(rng.uniform(0.3, 0.45) if k % 5 < 3 else 0), "en", "mixed") for k in range(size)]
    docs += [(size + k, text(rng.uniform(0.1, 0.3)), "en", "code") for k in range(400)]
    docs += [(size + 400 + k, text(0), "en", "prose") for k in range(2000)]
    judged = quality_rules.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in judged.where("NOT base_failed").collect()}
    assert len(kept) == len(docs)
    assert all(stays == (k >= size or k % 5 > 2) for k, stays in kept.items())


def test_repeated_passages_stay_once(spark):
    # Made-up sentences; the passage begins in the middle of a line.
    passage = " ".join(f"Passage sentence {k} goes on for some more words." for k in range(8))
    docs = spark.createDataFrame([
        (1, f"first text with {passage} and its own end"), (2, f"Another one. {passage} Second end here."),
        (3, "Nothing to see in this one. It is short."), (4, None), (5, ""), (6, passage)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert found == {1: f"first text with {passage} and its own end", 2: "Another one. Second end here.",
                     3: "Nothing to see in this one. It is short.", 4: None, 5: "", 6: ""}


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_rows_keep_their_text(spark, parts):
    # Made-up sentences; the same row four times, and a later document with the same text.
    text = " ".join(f"Repeated sentence {k} goes on for some more words." for k in range(8))
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, None), (2, text)], "doc_id long, text string")
    found = sentence_spans.remove_repeated_passages(docs.repartition(parts)).collect()
    assert Counter((r.doc_id, r.text) for r in found) == {(1, text): 4, (None, None): 1, (2, ""): 1}


def test_shards_are_even_and_numbered(odd_docs):
    found = kd_shards.shard_documents(odd_docs, shards=4).toPandas()
    assert len(found) == odd_docs.count() and set(found.shard) == {0, 1, 2, 3}
    size = found.groupby("shard")["size"].sum()
    assert size.max() - size.min() <= found["size"].max()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_fingerprints_estimate_containment(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprints(docs).collect()}
    assert found[18].fingerprint == found[21].fingerprint
    assert found[0].fingerprint == "" and found[9].fingerprint
    pair = docs.sparkSession.createDataFrame(
        [(found[18].sketch, found[27].sketch, found[60].sketch)], "a array<long>, b array<long>, c array<long>")
    near, far = pair.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c")).first()
    assert near > 0.6 and far < 0.1


def test_short_texts_are_found_in_longer_ones(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
        rows.append((" ".join(words[100:117 + rng.randrange(12)]), " ".join(words)))
    found = spark.createDataFrame(rows, "short string, long string").select(
        fingerprints.sketch("short").alias("a"), fingerprints.sketch("long").alias("b")) \
        .select(fingerprints.likeness("a", "b").alias("near")).collect()
    assert sum(r.near == 1 for r in found) >= 299


def test_votes_tell_symbols_from_prose(docs, rows, spark):
    rng = random.Random(8)
    train = [(k, " ".join(rng.choices(["the", "of", "stone", "river", "ends"], k=40)) if k % 2
              else " ".join(rng.choices(["##", "$%", "||", "&&&"], k=40))) for k in range(200)]
    frame = spark.createDataFrame([*train, (None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(999, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in frame.select(
        "doc_id", neighbour_votes.vote(spark, neighbour_votes.fit_votes(frame, labels)).alias("score")).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(150, 200))
    assert 0 <= scores[None] <= 1 and 0 <= scores[999] <= 1


def test_empty_tables_stay_empty(docs):
    none = docs.limit(0)
    for result in (packing.packed_documents(none), token_matrices.token_matrices(none),
                   piece_codec.encode_documents(none), quality_rules.judge(none),
                   sentence_spans.remove_repeated_passages(none), kd_shards.shard_documents(none),
                   fingerprints.fingerprints(none), jaccard_join.near_duplicate_groups(none),
                   neighbour_votes.keep_likely_good(none, neighbour_votes.fit_votes(none, none.selectExpr(
                       "doc_id", "1 AS label")))):
        assert result.count() == 0


def test_checksum_of_ids_is_unsigned(docs):
    row = packing.packed_documents(docs.where("doc_id = 0")).first()
    assert row.ids_crc32 == zlib.crc32(bytes(4)) and row.length == 1


def test_cutoffs_follow_the_habits_of_a_source(spark):
    rng = random.Random(8)

    def text(length):
        return " ".join("".join(rng.choices("abcdefgh", k=length + rng.randint(-1, 1))) for _ in range(60))

    docs = [(k, text(4 if k % 2 else 9), "en", "short" if k % 2 else "long") for k in range(600)]
    docs += [(1000, text(9), "en", "short"), (1001, text(9), "en", "long")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    judged = {row.doc_id: row.kept for row in quality_rules.judge(docs).collect()}
    assert [doc_id for doc_id, kept in judged.items() if not kept] == [1000]

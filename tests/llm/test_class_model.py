"""Test exchange clustering and the class-based bigram model."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabforge.frames import create_local_df
from tabforge.llm import exchange
from tabforge.llm.class_model import ClassModel, ClassModelSettings, Units
from tabforge.llm.queries import score_perplexity
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

END_TOKEN = " "
WORD_CLASSES = [
    [f"{pos_tag}{n}" for n in range(8)] for pos_tag in ("det", "noun", "verb")
]


def tokenize(text):
    return [*map(bytes.decode, (text or "").encode().lower().split()), END_TOKEN]


def unigram_score(tokens, counts, total):
    return sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )


def likelihood(counts, classes, n_classes):
    membership = np.eye(n_classes)[classes]
    pair_counts = membership.T @ counts @ membership
    class_counts = pair_counts.sum(axis=1)
    pair_term, class_term = (
        sum(n * math.log(n) for n in arr.flat if n)
        for arr in (pair_counts, class_counts)
    )
    return pair_term - 2 * class_term


def test_blockwise_exchange_matches_full_likelihood_recomputation(spark, monkeypatch):
    sequence = [0, *random.Random(1).choices(range(14), weights=range(5, 19), k=700), 0]
    pair_counts = Counter(pairwise(sequence))
    counts = np.array([[pair_counts[a, b] for b in range(14)] for a in range(14)])
    rows = [(*pair, n) for pair, n in pair_counts.items()]
    bigrams_df = create_local_df(spark, rows, "previous int, unit int, n bigint")
    expected = exchange.cluster_units(bigrams_df, counts.sum(axis=1), 4, max_sweeps=0)
    initial_likelihood = likelihood(counts, expected, 4)
    for unit in 2 * sorted(range(1, 14), key=lambda unit: -counts[unit].sum()):
        candidates = [
            np.where(np.arange(14) == unit, k, expected)
            for k in (expected[unit], 1, 2, 3)
        ]
        expected = max(candidates, key=lambda classes: likelihood(counts, classes, 4))
    monkeypatch.setattr(exchange, "BLOCK_UNITS", 5)
    assert (
        exchange.cluster_units(bigrams_df, counts.sum(axis=1), 4, 2).tolist()
        == expected.tolist()
    )
    assert likelihood(counts, expected, 4) > initial_likelihood


def test_recovers_synthetic_grammar_and_lowers_held_out_perplexity(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choice(words) for words in WORD_CLASSES * 10) for _ in range(101)
    ]
    model = ClassModel.train(
        create_documents_df(spark, texts[1:]), ClassModelSettings(4, n_pools=3)
    )
    class_by_word = {row.word: row.word_class for row in model.word_classes().collect()}
    assert sorted(
        tuple({class_by_word[word] for word in words}) for words in WORD_CLASSES
    ) == [(1,), (2,), (3,)]
    reversed_text = " ".join(reversed(texts[0].split()))
    original_row, reversed_row = sorted(
        model.score(create_documents_df(spark, [texts[0], reversed_text])).collect()
    )
    assert 7 < original_row.perplexity < 9 and reversed_row.perplexity > 1000
    assert (
        original_row.score
        > original_row.unigram_score
        == pytest.approx(reversed_row.unigram_score)
    )


def test_frequent_words_are_clustered_individually(spark):
    # These words share a suffix, so pooling could not distinguish nouns from verbs.
    nouns, verbs = (
        [f"{pos_tag}{n}ing" for n in (*range(1500), "o" * 70)] for pos_tag in "nv"
    )
    docs_df = create_documents_df(
        spark, [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)] * 30
    )
    assignments = []
    for settings in (ClassModelSettings(), ClassModelSettings(broadcast_words=100)):
        rows = ClassModel.train(docs_df, settings).word_classes().collect()
        assignments.append({row.word: row.word_class for row in rows})
    assert set(map(assignments[0].get, nouns)).isdisjoint(
        map(assignments[0].get, verbs)
    )
    assert assignments[0] == assignments[1]


def test_lookup_hashes_distinct_input_words_instead_of_vocabulary(monkeypatch):
    value_set_sizes, index_in = [], pc.index_in

    def index_in_spy(values, value_set):
        value_set_sizes.append(len(value_set))
        return index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    # A word joined to several texts in a slice produces duplicate entries.
    word_ids = [*range(5000), 7]
    units = Units(
        pa.array([f"w{n}" for n in word_ids]),
        pa.array([2 + n for n in word_ids]),
        1,
        5000,
    )
    assert (
        units.of(pa.array(["w7", "rare", "w0", "w7"] * 50)).tolist()
        == [9, 1, 2, 9] * 50
    )
    assert value_set_sizes == [3]
    assert units.of(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("broadcast_words", [20, 100_000])
def test_reloaded_model_matches_reference_scores_on_edge_cases(
    odd, folder, broadcast_words
):
    settings = ClassModelSettings(5, 2, 7, 1, 0.5, broadcast_words)
    ClassModel.train(odd.filter("NOT doc_id <=> 909"), settings).save(folder)
    model = ClassModel.load(folder)
    train_docs = [
        tokenize(text) for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id != 909
    ]
    words = sorted(
        {token for row in EDGE_CASE_ROWS for token in tokenize(row[1])} - {END_TOKEN}
    )
    class_by_word = dict(zip(words, model.classes[model.units.of(pa.array(words))])) | {
        END_TOKEN: 0
    }
    class_by_word |= {
        row.word: row.word_class for row in model.word_classes().collect()
    }
    counts = Counter(token for tokens in train_docs for token in tokens)
    transition_counts = Counter(
        p
        for tokens in train_docs
        for p in pairwise(map(class_by_word.get, [END_TOKEN, *tokens]))
    )
    class_totals = Counter()
    for token, n in counts.items():
        class_totals[class_by_word[token]] += n + 0.5
    for pool_class in model.classes[1:8]:
        class_totals[pool_class] += 0.5

    def compute_expected_row(doc_id, tokens):
        score = 0
        for previous, token in pairwise([END_TOKEN, *tokens]):
            a, b = class_by_word[previous], class_by_word[token]
            transition_prob = (transition_counts[a, b] + 0.5) / sum(
                transition_counts[a, k] + 0.5 for k in class_totals
            )
            score += math.log10(
                transition_prob * (counts[token] + 0.5) / class_totals[b]
            )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            unigram_score(tokens, counts, counts.total()),
            score,
        )

    expected = sorted(
        (compute_expected_row(row[0], tokenize(row[1])) for row in EDGE_CASE_ROWS),
        key=repr,
    )
    actual = sorted((row[:5] for row in model.score(odd).collect()), key=repr)
    assert actual == list(map(pytest.approx, expected))


def test_model_trained_on_empty_corpus_returns_finite_scores(spark, empty):
    model = ClassModel.train(empty)
    assert model.score(empty).isEmpty() and model.n_tokens == 0
    rows = model.score(create_documents_df(spark, [None, "some words"])).collect()
    assert [(row.n_known, row.unigram_score, row.score < 0) for row in rows] == [
        (0, 0, True)
    ] * 2


def test_perplexity_job_excludes_held_out_documents_from_training(
    spark, tables, delivered
):
    held_out = {i for i in delivered if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: tokenize(row["text"]) for i, row in delivered.items()}
    counts = Counter(token for i in tokens if i not in held_out for token in tokens[i])
    total = counts.total()
    rows = score_perplexity(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(delivered)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (row.doc_id in held_out, len(doc_tokens), n_known, total)
        assert row.base_score == pytest.approx(
            unigram_score(doc_tokens, counts, total), rel=1e-10
        )

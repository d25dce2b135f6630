"""Test PPM context trees and language identification."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabforge.llm.language import LanguageIdentifier, LanguageSettings
from tabforge.llm.ppm import ContextTree
from tabforge.llm.queries import identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

TRAINING_ROWS = [
    (i, generate_text(i, 150, lang), lang)
    for i, lang in enumerate(["de", "en", "fr"] * 6)
]


def extract_ngrams(text, order):
    data = b" " * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def compute_reference_bits(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for doc in train_texts for ngram in extract_ngrams(doc, order)
    ):
        for skip in range(order + 1):
            context_counts[context[skip:]][byte] += 1
    bits = 0
    for context, byte in extract_ngrams(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts.get(context[skip:]) for skip in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.train(create_documents_df(spark, TRAINING_ROWS))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    model = LanguageIdentifier.train(
        create_documents_df(spark, TRAINING_ROWS), LanguageSettings(order)
    )
    texts = [
        generate_text(50, 40, "de"),
        f"  42 {generate_text(51, 30).upper()} мир, zebra!",
    ]
    texts += ["é", generate_text(52, 9, "fr")]
    for text, row in zip(
        texts, sorted(model.identify(create_documents_df(spark, texts)).collect())
    ):
        bits = {
            lang: compute_reference_bits(
                [doc for _, doc, doc_lang in TRAINING_ROWS if doc_lang == lang],
                text,
                order,
            )
            for lang in ("de", "en", "fr")
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.code_bits == pytest.approx(bits[row.lang_pred])
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - b) for b in bits.values())
        )


def test_next_byte_probabilities_sum_to_one():
    data = bytes(random.Random(1).choices(b"abcde", k=300))
    ngrams = [int.from_bytes(data[i : i + 4]) for i in range(297)]
    tree = ContextTree.of(*np.unique(ngrams, return_counts=True), order=3)
    for context in (data[:3], b"zab", b"zza", b"zzz"):
        bits = tree.code_lengths(int.from_bytes(context) * 256 + np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_reloaded_identifier_returns_same_predictions(identifier, odd, folder):
    identifier.save(folder)
    reloaded = LanguageIdentifier.load(folder)
    assert reloaded.identify(odd).collect() == identifier.identify(odd).collect()


def test_language_ties_break_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [(1, "same text", "yy"), (2, "same text", "xx"), (3, None, "aa")]
    )
    row = LanguageIdentifier.train(docs_df).identify(docs_df).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)


def test_edge_case_rows_are_undetermined_only_without_letters(odd, empty):
    rows = LanguageIdentifier.train(odd).identify(odd).collect()
    has_letter = [
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.lang_pred != "und") for row in rows) == sort_rows(
        has_letter
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)
    untrained = LanguageIdentifier.train(empty)
    assert {row[1:3] for row in untrained.identify(odd).collect()} == {("und", 0)}
    assert untrained.keep_identified(odd).count() == sum(flag for _, flag in has_letter)


def test_filter_drops_unseen_scripts_and_texts_without_letters(identifier, odd, empty):
    expected = [row for row in odd.collect() if (row.n_chars or 0) > 100]
    actual = identifier.keep_identified(odd.filter("NOT doc_id <=> 905")).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert identifier.keep_identified(empty).isEmpty()


def test_language_job_is_accurate_on_held_out_documents(spark, tables, delivered):
    rows = identify_languages(spark, tables).collect()
    assert len(rows) == len(delivered)
    held_out = [(delivered[row.doc_id], row.lang_pred) for row in rows if row.held_out]
    is_correct = [
        doc["lang"] == predicted
        for doc, predicted in held_out
        if doc["lang"] and doc["text"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0

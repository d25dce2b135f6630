"""Test text slicing, fold assignment, sampling, word counts and term scanning."""

import zlib
from collections import Counter

import pyarrow as pa

from tabforge.llm.documents import bounded_sample, in_fold, text_slices
from tabforge.llm.words import TermScanner, count_words, most_frequent
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


def test_slices_preserve_order_and_do_not_split_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fg", "hi"])
    slices = [(offset, chunk.to_pylist()) for offset, chunk in text_slices(texts, 4)]
    assert slices == [
        (0, ["ab", ""]),
        (2, ["c" * 50]),
        (3, ["", "de", "fg"]),
        (6, ["hi"]),
    ]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, *range(-5, 30)]
    rows = (
        create_documents_df(spark, [(i, "") for i in ids])
        .select("doc_id", in_fold(7, 2))
        .collect()
    )
    assert dict(rows) == {
        i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in ids
    }


def test_bounded_sample_caps_each_label_and_keeps_small_groups(spark):
    rows = [(i, "x" * 36, "en") for i in range(3000)] + [
        (-i, "y", "de") for i in range(1, 9)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (5000, "z" * 50_000, "en"), (5001, "z", None)]
    )
    sample = bounded_sample(docs_df, "lang", 20_000).collect()
    sizes = Counter(row.lang for row in sample)
    assert (
        sizes.keys() == {"en", "de"} and sizes["de"] == 8 and 170 <= sizes["en"] <= 200
    )
    assert sorted(sample) == sorted(
        bounded_sample(docs_df.repartition(5), "lang", 20_000).collect()
    )


def test_word_counts_match_counter_and_ties_sort_lexicographically(odd):
    texts = [(row[1] or "").encode() for row in EDGE_CASE_ROWS]
    expected = Counter(word.decode() for text in texts for word in text.lower().split())
    counts_df = count_words(odd).cache()
    assert dict(counts_df.collect()) == expected
    ranked = sorted(expected, key=lambda word: (-expected[word], word))
    assert most_frequent(counts_df, 500)["word"].to_pylist() == ranked[:500]


def test_terms_ignore_case_and_punctuation_in_any_script():
    terms = TermScanner().scan(pa.array(["“Über” МИР, 42!", "", "über—мир 43"]))
    assert terms.owners.tolist() == [0, 0, 0, 2, 2, 2]
    assert (terms.hashes()[:3] == terms.hashes()[3:]).tolist() == [True, True, False]

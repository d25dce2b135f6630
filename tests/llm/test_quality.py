"""Tests for quality metrics and cutoffs with a bounded false rejection rate."""

import math
import random
import re
from collections import Counter

import pytest

from tabforge.frames import create_local_df, project
from tabforge.llm.quality import QualityFilter, measure_texts
from tabforge.llm.queries import screen_quality
from tabforge.llm.risk_control import (
    Guarantee,
    binomial_upper_bound,
    log_binomial_cdf,
    select_cutoffs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HOLDOUT_SCHEMA = "stratum string, level int, is_good boolean"
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_reference_counts(text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def binomial_cdf(k, n, rate):
    return sum(
        math.exp(
            math.log(math.comb(n, i)) + i * math.log(rate) + (n - i) * math.log1p(-rate)
        )
        for i in range(k + 1)
    )


def test_counts_match_python_reference(spark, odd):
    rng = random.Random(1)
    parts = ["a", "b", "A", "é😀", "#<", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(300)]
    rows = [*enumerate(texts), (300, "a " * 50_000), (301, generate_text(5, 150_000))]
    docs_df = odd.unionByName(
        create_documents_df(spark, rows), allowMissingColumns=True
    )
    expected = [
        (row[0], *compute_reference_counts(row[1])) for row in [*EDGE_CASE_ROWS, *rows]
    ]
    assert sort_rows(
        measure_texts(docs_df).select("doc_id", *COUNT_COLUMNS).collect()
    ) == sort_rows(expected)


def test_binomial_tails_and_bounds_are_exact(spark):
    cases_df = create_local_df(
        spark, [(0, 59), (1, 2), (3, 200), (900, 30_000)], "k bigint, n bigint"
    )
    tail = log_binomial_cdf("k", "n", "0.05D")
    bound = binomial_upper_bound("k", "n", "0.01D")
    for k, n, log_tail, upper in project(
        cases_df, ["k", "n"], tail=tail, bound=bound
    ).collect():
        assert log_tail == pytest.approx(math.log(binomial_cdf(k, n, 0.05)))
        assert binomial_cdf(k, n, upper) == pytest.approx(0.01)


@pytest.mark.parametrize(("n_strata", "fewest"), [(1, 59), (4, 86)])
def test_more_strata_require_more_labels_per_stratum(spark, n_strata, fewest):
    def count_calibrated_strata(n_good):
        rows = [(name, 0, True) for name in [None, "a", "b", "c"][:n_strata]] * n_good
        return select_cutoffs(
            create_local_df(spark, rows, HOLDOUT_SCHEMA), range(5), Guarantee()
        ).count()

    assert (count_calibrated_strata(fewest - 1), count_calibrated_strata(fewest)) == (
        0,
        n_strata,
    )


def test_guarantee_holds_for_all_strata_simultaneously(spark):
    # Good documents have levels uniform on 0..99, so cutoff c rejects (99 - c)% in expectation.
    rng = random.Random(2)
    good_rows = [
        (str(s), rng.randrange(100), True) for s in range(60) for _ in range(400)
    ]
    bad_rows = [
        (str(s), rng.randrange(60, 100), False) for s in range(60) for _ in range(1000)
    ]
    holdout_df = create_local_df(spark, good_rows + bad_rows, HOLDOUT_SCHEMA)
    cutoffs = select_cutoffs(holdout_df, range(100), Guarantee(0.1, 0.95)).collect()
    assert len(cutoffs) == 60 and all(89 <= row.cutoff < 99 for row in cutoffs)
    assert all(
        row.good_rejected / 400 < row.false_rejection_bound <= 0.1 for row in cutoffs
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    def generate_symbol_text(seed, interval):
        return " ".join(
            w + "#" * (i % interval == 0)
            for i, w in enumerate(generate_text(seed, 60).split())
        )

    rows = [(i, generate_text(i, 60), "en") for i in range(100)]
    rows += [(i, generate_symbol_text(i, 4), "code") for i in range(100, 200)]
    labels = [(i, 1) for i in range(200)] + [(0, 1), (None, 1), (200, None), (204, 1)]
    rows += [
        (200, generate_symbol_text(0, 4), "en"),
        (201, generate_symbol_text(1, 4), "code"),
        (202, generate_symbol_text(2, 1), "code"),
    ]
    rows += [
        (203, generate_symbol_text(3, 1), "rare"),
        (204, generate_text(4, 60), "rare"),
        (205, generate_symbol_text(5, 10), "en"),
    ]
    screened_df = QualityFilter().screen(
        create_documents_df(spark, rows), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    rows_by_id = {row.doc_id: row for row in screened_df.collect()}
    rejected = {i: row.broken_rules for i, row in rows_by_id.items() if not row.kept}
    assert rejected == {200: ["symbols"], 202: ["symbols"]}
    assert (
        rows_by_id[203].false_rejection_bound is None
        and rows_by_id[0].false_rejection_bound < 0.05
    )


def test_only_base_rules_apply_without_labels(spark, odd, empty):
    labels_df = create_local_df(spark, [], LABELS_SCHEMA)
    actual = QualityFilter().screen(odd, labels_df).select("doc_id", "kept").collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], not compute_reference_counts(row[1])[-1]) for row in EDGE_CASE_ROWS
    )
    assert QualityFilter().screen(empty, labels_df).isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, tables, capsys):
    measure_texts(spark.read.parquet(f"{tables}/documents.parquet")).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_job_rejects_low_quality_and_retains_good_documents(spark, tables, delivered):
    rows = screen_quality(spark, tables).collect()
    expected = [
        (i, *compute_reference_counts(row["text"])) for i, row in delivered.items()
    ]
    assert sorted(row[:7] for row in rows) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    calibrated_rows = [
        row for row in rows if row.false_rejection_bound and not row.base_failed
    ]
    confusion_matrix = Counter(
        (delivered[row.doc_id].get("quality"), row.kept) for row in calibrated_rows
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]

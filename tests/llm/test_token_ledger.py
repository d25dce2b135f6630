"""Tests for token totals under inserts, updates, deletes and replayed batches."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tabforge.errors import ValidationError
from tabforge.frames import create_local_df
from tabforge.llm import token_ledger
from tabforge.llm.queries import RANK_FILE
from tabforge.llm.token_ledger import ACTIONS, TokenLedger, count_tokens
from tabforge.llm.vocabularies import vocabulary_path
from tabforge.sources.storage import Folder
from tabforge.streaming.replay import replay
from tabforge.streaming.upsert import start_foreach_batch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    with_conflicting_columns,
)

CHANGES_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens int, action string"


@pytest.fixture
def ledger(folder):
    return TokenLedger(folder / "ledger")


def commit(ledger, batch_id, rows):
    changes_df = with_conflicting_columns(
        create_local_df(ledger.folder.spark, rows, CHANGES_SCHEMA)
    )
    return ledger.commit(changes_df, batch_id)


def totals(ledger):
    return sort_rows(ledger.totals().collect())


def test_token_counts_match_reference_tokenizer(spark, empty):
    extra_texts = ["ab" * 150_000, f"a{' ' * 1_200_000}b", "x <|endoftext|>"]
    rows = [*EDGE_CASE_ROWS, *enumerate(extra_texts)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    counts_df = count_tokens(docs_df, vocabulary_path(RANK_FILE))
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    expected = [
        (row[0], len(reference_tokenizer.encode(row[1] or "")), "byte_bpe_50k")
        for row in rows
    ]
    actual = counts_df.select("doc_id", "n_tokens", "tokenizer").collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert count_tokens(empty, vocabulary_path(RANK_FILE)).isEmpty()


def test_totals_match_full_recompute_after_each_batch_and_compaction(
    ledger, monkeypatch
):
    monkeypatch.setattr(token_ledger, "MAX_PARTS", 2)
    rng, latest_by_key = random.Random(1), {}
    keys = [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2", None)]
    for batch_id in range(4):
        rows = [
            (
                i,
                rng.choice(["web", None]),
                rng.choice("ab"),
                v,
                rng.randint(0, 99),
                action,
            )
            for (i, v), action in zip(rng.sample(keys, 50), rng.choices(ACTIONS, k=50))
        ]
        assert commit(ledger, batch_id, rows)
        latest_by_key |= {(row[0], row[3]): row for row in rows}
        groups = defaultdict(list)
        for row in (row for row in latest_by_key.values() if row[5] != "delete"):
            groups[row[1:4]].append(row[4])
        assert totals(ledger) == sort_rows(
            (*key, len(n), sum(n)) for key, n in groups.items()
        )
    assert sum(row.n_tokens for row in ledger.entries().collect()) == sum(
        map(sum, groups.values())
    )
    assert len({file.rpartition("/")[0] for file in ledger.entries().inputFiles()}) == 2


def test_batch_commit_is_idempotent(ledger):
    first_batch = [
        (1, "web", "en", "v1", 10, "insert"),
        (None, "web", "en", "v1", 1, "insert"),
    ]
    assert commit(ledger, "a", first_batch) and commit(
        ledger, "b", [(1, "web", "en", "v1", 7, "revise")]
    )
    assert not commit(TokenLedger(ledger.folder), "a", first_batch)
    assert ledger.batch_ids() == ["a", "b"] and totals(ledger) == [
        ("web", "en", "v1", 2, 8)
    ]


def test_failed_manifest_write_leaves_ledger_unchanged(ledger, monkeypatch):
    def raise_storage_error(*_, **__):
        raise OSError("storage is gone")

    rows = [(1, "web", "en", "v1", 10, "insert")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_json", raise_storage_error)
        commit(ledger, 1, rows)
    assert totals(ledger) == []
    assert commit(ledger, 1, rows) and totals(ledger) == [("web", "en", "v1", 1, 10)]


def test_commit_handles_edge_cases_and_rejects_invalid_actions(ledger):
    assert commit(ledger, "empty", []) and totals(ledger) == []
    changes = [(1, 5, "insert"), (1, 5, "insert"), (2, 3, "insert"), (2, 40, "revise")]
    changes += [
        (3, 9, "insert"),
        (3, None, "delete"),
        (4, None, "insert"),
        (5, 9, "delete"),
    ]
    changes += [(None, 100, "insert"), (None, 100, "insert"), (None, 7, "revise")]
    commit(
        ledger, "odd", [(i, None, None, None, n, action) for i, n, action in changes]
    )
    assert totals(ledger) == [(None, None, None, 5, 245)]
    for action in ("upsert", None):
        with pytest.raises(ValidationError):
            commit(ledger, "bad", [(1, "web", "en", "v1", 1, action)])
    assert ledger.batch_ids() == ["empty", "odd"]


def test_ledger_works_as_streaming_sink_across_restart(spark, folder, ledger):
    changes_df = create_local_df(
        spark, [(i, "web", "en", "v1", i, "insert") for i in range(30)], CHANGES_SCHEMA
    )
    replay(
        changes_df,
        lambda stream_df: start_foreach_batch(stream_df, ledger.commit, folder),
        folder,
    )
    assert len(ledger.batch_ids()) == 3 and totals(ledger) == [
        ("web", "en", "v1", 30, 435)
    ]

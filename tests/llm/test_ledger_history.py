"""Test the token ledger with a long commit history and a crash between its last two writes."""

import pytest

from tabforge.frames import create_local_df
from tabforge.llm.token_ledger import TokenLedger
from tabforge.sources.storage import Folder

CHANGES_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, action string"


def create_revision_df(spark, n_tokens):
    return create_local_df(
        spark, [(1, "web", "en", "v1", n_tokens, "revise")], CHANGES_SCHEMA
    )


@pytest.mark.parametrize("n_commits", [0, 1, 2, 3, 4, 5, 1000])
def test_finds_latest_commit_with_few_existence_checks(
    folder, tmp_path, monkeypatch, n_commits
):
    (tmp_path / "commits").mkdir()
    for version in range(n_commits):
        (tmp_path / "commits" / f"{version:012d}.json").touch()
    checked_paths, exists = [], Folder.exists
    monkeypatch.setattr(
        Folder, "exists", lambda path: checked_paths.append(path) or exists(path)
    )
    assert TokenLedger(folder)._n_commits() == n_commits and len(checked_paths) <= 21


def test_retry_after_failed_manifest_write_commits_batch_exactly_once(
    spark, folder, monkeypatch
):
    ledger = TokenLedger(folder)
    write_json = Folder.write_json

    def fail_on_manifest_write(target_folder, *args, **kwargs):
        if target_folder.path.endswith("commits"):
            raise OSError("storage is unavailable")
        return write_json(target_folder, *args, **kwargs)

    assert ledger.commit(create_revision_df(spark, 10), "2026/01/01")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(Folder, "write_json", fail_on_manifest_write)
        ledger.commit(create_revision_df(spark, 20), "")
    assert ledger.commit(create_revision_df(spark, 20), "")
    assert not any(
        ledger.commit(create_revision_df(spark, 99), batch_id)
        for batch_id in ("2026/01/01", "")
    )
    assert ledger.batch_ids() == ["2026/01/01", ""]
    assert ledger.totals().collect() == [("web", "en", "v1", 1, 20)]

"""Maintain token totals by source, language and tokenizer version from incremental change batches.

The ledger is a table of signed entries: +1 adds a document's count and -1 reverses it. A batch
reverses the current counts of the documents it changes, appends their new counts, and adds the sum
of these entries to the previous totals. Only the texts in the batch are tokenized.

Each commit writes to its own folder and then publishes a numbered manifest with a rename. Readers
only follow manifests, so a failed attempt does not affect the totals. The latest manifest records
its own batch id, and every earlier batch has a receipt file named after the hash of its id. A
commit therefore never lists or rewrites the history.
"""

import hashlib
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.errors import ValidationError
from tabforge.execution import materialize
from tabforge.frames import (
    cast_to_schema,
    with_columns,
    create_local_df,
    project,
    summarize,
)
from tabforge.functions.sql import is_in, literal
from tabforge.llm.documents import broadcast_if_small, make_text_udf
from tabforge.llm.vocabularies import BYTE_BPE_PATTERN, load_ranks
from tabforge.sources.storage import Folder, now

INSERT, REVISE, DELETE = ACTIONS = ("insert", "revise", "delete")
GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
ENTRIES_SCHEMA = f"doc_id bigint, {TOTALS_SCHEMA}"
MAX_PARTS = 32

# Maps the relative path of each entries table to its [min, max] doc_id, or [] if it has no ids.
Parts = dict[str, list[int]]

# The regex engine in tiktoken overflows its stack on a million consecutive spaces.
_MAX_SPLIT_BY_TIKTOKEN = 500_000


def count_tokens(
    docs: DataFrame, vocabulary: str, version: str | None = None
) -> DataFrame:
    """Replace the ``text`` column with ``n_tokens`` and ``tokenizer`` columns.

    ``vocabulary`` is a tiktoken rank file, whose name is the default ``version``. Null and empty
    texts have no tokens. Existing columns with those two names are overwritten; others are kept.
    """
    encoding = load_ranks(vocabulary)
    sc = docs.sparkSession.sparkContext
    text_encoding, piece_encoding = map(
        sc.broadcast, (encoding, load_ranks(vocabulary, "(?s).+"))
    )

    def count_text_tokens(text: str) -> int:
        if len(text) <= _MAX_SPLIT_BY_TIKTOKEN:
            return len(text_encoding.value.encode_ordinary(text))
        piece_counts = Counter(regex.findall(BYTE_BPE_PATTERN, text))
        return sum(
            n * len(piece_encoding.value.encode_ordinary(piece))
            for piece, n in piece_counts.items()
        )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_text_tokens, texts.to_pylist()), pa.int64())

    token_columns = {
        "tokenizer": F.lit(version or encoding.name),
        "n_tokens": make_text_udf(count_batch_tokens, "bigint")("text"),
    }
    return docs.withColumns(token_columns).drop("text")


@dataclass(frozen=True)
class TokenLedger:
    """A token ledger stored in a folder. Concurrent writers are not supported."""

    folder: Folder

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [self._manifest(n)["batch_id"] for n in range(1, self._n_commits() + 1)]

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty (source, lang, tokenizer) group."""
        return self._read(self._manifest(self._n_commits())["totals"], TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the signed entries not cancelled by compaction. They sum to the totals."""
        return self._read(self._manifest(self._n_commits())["entries"], ENTRIES_SCHEMA)

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        Commits are idempotent, so this is an exactly-once ``foreachBatch`` sink. ``changes`` has
        the columns ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``action``.

        Inserts and revisions both upsert the count for a (doc_id, tokenizer) key, and may change
        its source or language. A delete removes the count if it exists. Rows with the same key
        are deduplicated: a delete takes precedence, then the largest count. A null source, lang
        or tokenizer forms its own group, and a null count is treated as 0. Inserted rows with a
        null id are each counted and cannot be changed later. A null or unknown action raises an
        error and nothing is committed. Other columns are ignored.
        """
        batch_id = str(batch_id)
        n_commits = self._n_commits()
        prev_manifest = self._manifest(n_commits)
        receipts = self.folder / "receipts"
        if (
            batch_id == prev_manifest["batch_id"]
            or (receipts / f"{_hash_batch_id(batch_id)}.json").exists()
        ):
            return False
        fields = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
        changes = materialize(cast_to_schema(changes, f"{fields}, action string"))
        stats = summarize(
            changes,
            first_id="min(doc_id)",
            last_id="max(doc_id)",
            n_unknown=f"count_if({is_in('action', ACTIONS)} IS NOT TRUE)",
        ).first()
        if stats.n_unknown:
            raise ValidationError(
                f"{stats.n_unknown} changes have none of the actions {ACTIONS}"
            )

        attempt_path = f"batches/{uuid.uuid4().hex}"
        parts = prev_manifest["entries"]
        id_range, deltas = [], _new_entries(changes)
        if stats.first_id is not None:
            id_range = [stats.first_id, stats.last_id]
            deltas = deltas.unionByName(self._reversals(changes, parts, *id_range))
        attempt_folder = self.folder / attempt_path
        entries = (attempt_folder / "entries").write_table(
            deltas.sortWithinPartitions("doc_id")
        )
        combined = self._read(prev_manifest["totals"], TOTALS_SCHEMA).unionByName(
            entries.drop("doc_id")
        )
        (attempt_folder / "totals").write_table(_net_totals(combined, GROUP))
        parts = parts | {f"{attempt_path}/entries": id_range}
        manifest = {
            "batch_id": batch_id,
            "totals": [f"{attempt_path}/totals"],
            "entries": (
                parts if len(parts) <= MAX_PARTS else self._compact(parts, attempt_path)
            ),
            "committed_at": now(),
        }
        if n_commits:
            receipts.write_json(
                _hash_batch_id(prev_manifest["batch_id"]),
                {"batch_id": prev_manifest["batch_id"]},
            )
        (self.folder / "commits").write_json(
            f"{n_commits:012d}", manifest, replace=False
        )
        return True

    def _reversals(
        self, changes: DataFrame, parts: Parts, first: int, last: int
    ) -> DataFrame:
        """Return entries reversing the changed keys' counts, pruning parts by id range."""
        overlapping_paths = [
            path
            for path, ids in parts.items()
            if ids and ids[0] <= last and first <= ids[1]
        ]
        existing = self._read(overlapping_paths, ENTRIES_SCHEMA).filter(
            F.col("doc_id").between(first, last)
        )
        changed_keys = project(
            changes, named_id="doc_id", named_tokenizer="tokenizer"
        ).distinct()
        join_condition = F.expr("doc_id = named_id AND tokenizer <=> named_tokenizer")
        matched = existing.join(
            broadcast_if_small(changed_keys), join_condition, "semi"
        )
        return with_columns(
            _net_totals(matched, ("doc_id", *GROUP)),
            n_docs="-n_docs",
            n_tokens="-n_tokens",
        )

    def _compact(self, parts: Parts, attempt_path: str) -> Parts:
        """Write the net entries as one part sorted by id, so lookups don't grow with history."""
        net_entries = _net_totals(self._read(parts, ENTRIES_SCHEMA), ("doc_id", *GROUP))
        (self.folder / attempt_path / "standing").write_table(
            net_entries.orderBy("doc_id")
        )
        ids = sorted(doc_id for id_range in parts.values() for doc_id in id_range)
        return {f"{attempt_path}/standing": ids[:1] + ids[-1:]}

    def _n_commits(self) -> int:
        """Count commits by exponential search, since manifests are numbered from 0 without gaps."""

        def is_missing(commit_index: int) -> bool:
            return not (self.folder / "commits" / f"{commit_index:012d}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def _manifest(self, n_commits: int) -> dict:
        """Return the manifest as of ``n_commits`` commits."""
        if not n_commits:
            return {"batch_id": None, "totals": [], "entries": {}}
        return (self.folder / "commits").require_json(f"{n_commits - 1:012d}")

    def _read(self, tables: Collection[str], schema: str) -> DataFrame:
        if not tables:
            return create_local_df(self.folder.spark, [], schema)
        paths = [(self.folder / table).path for table in tables]
        return self.folder.spark.read.schema(schema).parquet(*paths)


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()


def _new_entries(changes: DataFrame) -> DataFrame:
    """Return one positive entry per upserted key and per inserted row with a null id."""
    changes = with_columns(
        changes, n_tokens="coalesce(n_tokens, 0)", deleted=f"action = {literal(DELETE)}"
    )
    deduplicated = summarize(
        changes.filter("doc_id IS NOT NULL"),
        ["doc_id", "tokenizer"],
        winner="max(struct(deleted, n_tokens, source, lang))",
    ).select("doc_id", "tokenizer", "winner.*")
    null_id_inserts = changes.filter(
        f"doc_id IS NULL AND action = {literal(INSERT)}"
    ).drop("action")
    return cast_to_schema(
        with_columns(
            deduplicated.filter("NOT deleted").unionByName(null_id_inserts), n_docs="1"
        ),
        ENTRIES_SCHEMA,
    )


def _net_totals(entries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum signed entries by ``keys``, dropping groups whose document count nets to zero."""
    totals = summarize(entries, keys, n_docs="sum(n_docs)", n_tokens="sum(n_tokens)")
    return totals.filter("n_docs != 0")

"""Near-duplicate detection with SimHash (Charikar 2002): similar texts differ in few of 64 bits.

Fingerprints are deduplicated before the search, so any number of exact copies adds only one point.
Vantage-point trees link nearby fingerprints, and the connected components form the groups.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize, materialize_counted
from tabforge.frames import with_columns, project, union_by_name, summarize
from tabforge.llm.components import connected_components
from tabforge.llm.documents import (
    DOCUMENT_KEY,
    coalesce_for_write,
    unique_column_name,
    make_text_udf,
)
from tabforge.llm.vantage import MAX_SHARD_SIZE, hamming_links
from tabforge.operators.lookup import Lookup

HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """Finds near-duplicate texts using shingles of ``shingle_words`` words.

    Texts are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``max_shard_size`` only controls how the work is partitioned.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_shard_size: int = MAX_SHARD_SIZE

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit fingerprint: the bitwise majority of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms
        one shingle. Tied bits are 0, as are all bits of a null text or one with no words.
        """
        fingerprint_batch = partial(
            _compute_fingerprints, shingle_words=self.shingle_words
        )
        return make_text_udf(fingerprint_batch, "bigint")(text)

    def group(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

        A component contains all transitively linked rows. Its id is their smallest ``doc_id``,
        which is null only if all ids are null. Null and empty texts are linked like any other.
        Duplicate rows are each returned and counted, and other columns are ignored.
        """
        fingerprints = materialize(
            docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))
        )
        members = self._members(fingerprints, first="doc_id")
        components = summarize(
            members, ["label"], component_id="min(first)", component_size="sum(n)"
        )
        by_fingerprint = _salted_lookup(components).attach(
            members.select("fingerprint", "label"), ["label"], ["fingerprint"]
        )
        joined = _salted_lookup(by_fingerprint.drop("label")).attach(
            fingerprints, ["fingerprint"], ["doc_id"]
        )
        return joined.select("doc_id", "fingerprint", "component_id", "component_size")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, with all its columns.

        Ties on both id and text are broken arbitrarily. Null and empty texts count as duplicates
        of each other. Empty input produces empty output.
        """
        fingerprints, n_rows = materialize_counted(
            docs.select(
                F.expr(f"struct(doc_id IS NULL, doc_id, {DOCUMENT_KEY} AS key)").alias(
                    "rank"
                ),
                self.fingerprint("text").alias("fingerprint"),
            )
        )
        representatives = summarize(
            self._members(fingerprints, "rank"), ["label"], key="min(first).key"
        )
        return _keep_representatives(
            docs, fingerprints.select("rank.key"), representatives.select("key"), n_rows
        )

    def _members(self, fingerprints: DataFrame, first: str) -> DataFrame:
        """Return row count ``n``, minimum ``first`` and component ``label`` per ``fingerprint``."""
        distinct = materialize(
            summarize(
                fingerprints, ["fingerprint"], first=f"min({first})", n="count(*)"
            )
        )
        edges = hamming_links(distinct, self.max_distance, self.max_shard_size)
        labels = project(connected_components(edges), ["label"], fingerprint="node")
        labelled = distinct.join(labels, "fingerprint", "left")
        return materialize(with_columns(labelled, label="coalesce(label, fingerprint)"))


def _keep_representatives(
    docs: DataFrame, keys: DataFrame, representatives: DataFrame, n_rows: int
) -> DataFrame:
    """Keep one row per ``key`` in ``representatives``, given the keys of all ``n_rows`` rows.

    Most documents are unique, so only keys that are dropped or repeated need handling. If that
    set is small enough, it is broadcast. Otherwise the documents are shuffled once.
    """
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, F.expr(DOCUMENT_KEY))
    flagged_keys = union_by_name(
        [with_columns(keys, won="false"), with_columns(representatives, won="true")]
    )
    key_status = summarize(
        flagged_keys, ["key"], stays="max(won)", repeats="count_if(NOT won) > 1"
    )
    duplicate_keys = Lookup.of(
        coalesce_for_write(
            key_status.filter("repeats OR NOT stays").drop("repeats"), n_rows
        )
    )

    def select_join_key(df: DataFrame) -> DataFrame:
        return df.select(F.col("key").alias(key_col))

    if not duplicate_keys.is_small:
        return (
            keyed_docs.dropDuplicates([key_col])
            .join(select_join_key(representatives), key_col, "semi")
            .drop(key_col)
        )
    deduplicated = keyed_docs.join(
        F.broadcast(select_join_key(duplicate_keys.table)), key_col, "anti"
    )
    repeated_keys = select_join_key(duplicate_keys.table.filter("stays"))
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(F.broadcast(repeated_keys), key_col, "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(majority_bits, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        hash_bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        row_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _salted_lookup(df: DataFrame) -> Lookup:
    """Build a lookup that salts hot keys and is never broadcast, as it grows with the corpus."""
    return Lookup(df, is_small=False)

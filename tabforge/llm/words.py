"""Whitespace and Unicode-aware word tokenizers, and corpus word counts."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.execution import collect_summary
from tabforge.llm.arrays import (
    SliceHasher,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tabforge.llm.documents import text_slices

COUNT_BATCH_BYTES = 16 << 20
MAX_FREQUENT_WORD_BYTES = 64


def split_words(texts: pa.Array, fold_case: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into words and their text indices. ``fold_case`` lowercases A-Z."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts) if fold_case else texts
    )
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(non_empty),
        offsets_to_parent_indices(word_lists.offsets.to_numpy())[non_empty],
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` from :func:`split_words` and its count ``n``, pre-aggregated by task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"], COUNT_BATCH_BYTES):
                counts = pc.value_counts(split_words(texts)[0])
                yield pa.record_batch(counts.flatten(), names=["word", "n"])

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` rows of materialized word counts, by descending count, then word.

    Words over 64 bytes are excluded to bound the result size. A histogram of the counts is used
    to filter out the long tail before sorting.
    """
    short_words_df = counts_df.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    log_bucket = F.expr("int(8 * log2(n))")
    histogram = collect_summary(
        short_words_df.groupBy(log_bucket).count(), "magnitudes of word counts"
    )
    min_bucket, n_words = 0, 0
    for min_bucket, bucket_size in sorted(histogram, reverse=True):
        n_words += bucket_size
        if n_words >= limit:
            break
    top_df = (
        short_words_df.filter(log_bucket >= min_bucket)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
    )
    return top_df.toArrow()


@dataclass(frozen=True)
class Terms:
    """Term spans for a batch of texts. Offsets count code points, with a newline after each text."""

    code_points: np.ndarray
    text_offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hasher: SliceHasher

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        return self.hasher.between(self.starts, self.ends)


class TermScanner:
    """Extracts case-insensitive terms: runs of Unicode letters, marks and digits in any script."""

    _UNSEEN = np.uint32(2**32 - 1)

    def __init__(self) -> None:
        self._folded = np.zeros(0, np.uint32)
        self._hasher = SliceHasher()

    def scan(self, texts: pa.Array) -> Terms:
        """Extract terms from non-null texts. The result can only be hashed until the next scan."""
        joined = "\n".join(texts.to_pylist()) + "\n"
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        folded = self._fold(code_points)
        self._hasher.load(folded)
        boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_indices = offsets_to_parent_indices(np.searchsorted(starts, text_offsets))
        return Terms(
            code_points, text_offsets, text_indices, starts, ends, self._hasher
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase code points and map separators to 0. Character lookups are cached per task."""
        n_missing = int(code_points.max()) + 1 - len(self._folded)
        if n_missing > 0:
            self._folded = np.append(self._folded, np.full(n_missing, self._UNSEEN))
        folded = self._folded.take(code_points)
        uncached = np.unique(code_points[folded == self._UNSEEN])
        for character in map(chr, uncached):
            is_term_char = unicodedata.category(character)[0] in "LMN"
            self._folded[ord(character)] = (
                ord(character.lower()[0]) if is_term_char else 0
            )
        return self._folded.take(code_points) if len(uncached) else folded

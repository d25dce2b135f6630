"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at a mask's 1 positions, so a substitution at a 0 position does not
change it. Document seeds are joined to benchmark item seeds. Each hit gives a candidate alignment
between a document and an item, which is then verified word by word.

A seed is hot if it occurs many times in the benchmark, for example in an instruction prefix shared
by every item. Joining on it would pair every document containing the phrase with each of those
items. Instead, the windows around it are rehashed with masks that ignore only as many words as may
be substituted. Every hit on those hashes is an overlap, so the cost scales with the matches found.

A Bloom filter of the benchmark's seeds (at most 16 MB) prunes nearly all documents before the join.
Words are runs of letters and digits, and matching ignores case, punctuation and whitespace.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize, materialize_counted
from tabforge.frames import with_columns, project, summarize
from tabforge.llm.arrays import (
    SliceHasher,
    group_into_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_struct_array,
)
from tabforge.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    coalesce_for_write,
    expand_struct,
    unique_column_name,
    make_text_udf,
)
from tabforge.llm.words import TermScanner
from tabforge.operators.lookup import Lookup

MAX_FILTER_ADDRESS_BITS = 27
_WINDOWS_PER_BATCH = 1 << 10
_SEEDS_SCHEMA = "words array<bigint>, seeds array<struct<seed bigint, position bigint>>"
_OVERLAP_COLUMNS = ("start_word", "item_start_word", "n_words", "n_substituted")


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding ``window`` aligned words with at most ``substitutions`` mismatches.

    To guarantee that no overlap is missed, some mask must avoid each possible set of mismatch
    positions. Mask sets that fail this check are rejected. A seed is hot if it occurs more than
    ``max_places`` times in the benchmark; this threshold affects only performance.

    An item shorter than the window is compared in full, with at most one substitution.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    max_places: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at positions {mismatches}"
                )

    def hash_words(
        self, words: np.ndarray, has_short_items: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seeds at every position where it fits."""
        masks = [*self.masks, *self.opening_masks] if has_short_items else self.masks
        for mask_id, mask in enumerate(masks, start=1):
            seeds = np.full(max(len(words) - len(mask) + 1, 0), mask_id, np.uint64)
            for offset, bit in enumerate(mask):
                if bit == "1":
                    seeds += words[offset : offset + len(seeds)]
                    seeds *= np.uint64(SliceHasher.BASE)
            yield len(mask), seeds

    @property
    def shortest(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def opening_masks(self) -> list[str]:
        """Prefix masks for short items, one for each possible substitution position."""
        return [
            "".join(
                "0" if offset in ignored else "1" for offset in range(self.shortest)
            )
            for ignored in self._ignorable(self.shortest)
        ]

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a full window or a shorter item."""
        if length == self.window:
            return self.substitutions
        return min(1, self.substitutions, self.shortest - 1)

    def _ignorable(self, length: int) -> np.ndarray:
        """Return one row per combination of substitution positions within ``length`` words."""
        return np.array([*combinations(range(length), self.tolerance(length))], int)

    def hash_windows(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a column vector of window lengths and a hash matrix with one column per start.

        The full window and each short-item length get one row per combination of ignored positions.
        The length is included in the hash to distinguish an ignored last word from a missing one.
        """
        offsets = np.arange(self.window)[:, None]
        terms = words.take(starts + offsets, mode="clip") + offsets.astype(np.uint64)
        for _ in range(2):
            terms *= np.uint64(SliceHasher.BASE)
            terms ^= terms >> np.uint64(29)
        prefix_sums = terms.cumsum(axis=0)
        lengths, hashes = [], []
        for length in range(self.shortest, self.window + 1):
            ignored = self._ignorable(length)
            lengths += [length] * len(ignored)
            hashes.append(
                prefix_sums[length - 1] + np.uint64(length) - terms[ignored].sum(axis=1)
            )
        return np.array(lengths)[:, None], np.concatenate(hashes)

    def overlaps(
        self, is_match: np.ndarray, item_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, substitutions) for each run of matching windows in an alignment."""
        window = min(self.window, item_length)
        min_matches = window - self.tolerance(window)
        if len(is_match) < window:
            return
        kernel = np.ones(window, int)
        is_covered = (
            np.convolve(np.convolve(is_match, kernel, "valid") >= min_matches, kernel)
            > 0
        )
        run_bounds = np.flatnonzero(np.diff(is_covered, prepend=False, append=False))
        for start, end in run_bounds.reshape(-1, 2):
            matches = start + np.flatnonzero(is_match[start:end])
            length = matches[-1] + 1 - matches[0]
            yield matches[0], length, length - len(matches)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per passage shared by a document and a benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the zero-based offsets ``start_word`` and
    ``item_start_word``, the passage length ``n_words`` and the mismatch count ``n_substituted``.

    An item shorter than the window must occur in full, with at most one substitution. Items shorter
    than every mask are too short to indicate contamination and never match, nor do null or empty
    texts on either side. Duplicate rows are reported once, null ids are preserved, and other
    columns are ignored.
    """
    return (
        _find_verified_overlaps(docs, benchmark, seeds, _find_all_alignments)
        .distinct()
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds an overlap, preserving all columns."""
    key_column = unique_column_name(docs, "key")
    overlaps = _find_verified_overlaps(
        docs, benchmark, seeds, _find_one_alignment_per_doc
    )
    contaminated_keys = overlaps.select(F.col("key").alias(key_column)).distinct()
    return docs.join(
        broadcast_if_small(contaminated_keys),
        F.expr(f"{DOCUMENT_KEY} = {key_column}"),
        "anti",
    )


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter whose two bit addresses are a seed's leading bits and the bits that follow."""

    cells: np.ndarray
    address_bits: int

    @classmethod
    def of(cls, seeds: DataFrame, n_seeds: int) -> "_SeedFilter":
        address_bits = min(n_seeds.bit_length() + 9, MAX_FILTER_ADDRESS_BITS)
        address_exprs = (
            f"shiftrightunsigned(shiftleft(seed, {shift}), {64 - address_bits})"
            for shift in (0, address_bits)
        )
        addresses = project(
            seeds, address=f"explode(array({', '.join(address_exprs)}))"
        )
        bitmasks = project(
            addresses, cell="address div 64", bit="shiftleft(1L, int(address % 64))"
        )
        nonzero_cells = summarize(bitmasks, ["cell"], bits="bit_or(bit)").toArrow()
        cells = np.zeros(2 ** (address_bits - 6), np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells, address_bits)

    def positions(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of seeds that pass the filter. False positives are possible."""
        candidate_idx = np.flatnonzero(self._is_set(seeds))
        return candidate_idx[
            self._is_set(seeds[candidate_idx] << np.uint64(self.address_bits))
        ]

    def _is_set(self, seeds: np.ndarray) -> np.ndarray:
        addresses = (seeds >> np.uint64(64 - self.address_bits)).view(np.int64)
        return (self.cells[addresses >> 6] >> (addresses & 63)) & 1 == 1


def _extract_seeds(
    seeds: SpacedSeeds,
    seed_filter: _SeedFilter | None = None,
    has_short_items: bool = True,
) -> Column:
    """Extract the ``seeds`` of ``text`` that pass the filter, plus its hashed ``words`` if any do.

    Without a filter, texts are treated as benchmark items, and only short items get prefix seeds.
    """
    scanner = TermScanner()

    def hash_texts(texts: pa.Array) -> pa.Array:
        terms = scanner.scan(texts)
        words, text_idx = terms.hashes(), terms.owners
        text_lengths = np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
        short_starts = lengths_to_offsets(text_lengths)[:-1][
            (text_lengths >= seeds.shortest) & (text_lengths < seeds.window)
        ]
        candidates = []
        for mask_idx, (length, hashes) in enumerate(
            seeds.hash_words(words, has_short_items)
        ):
            if seed_filter:
                starts = seed_filter.positions(hashes)
            else:
                starts = (
                    np.arange(len(hashes))
                    if mask_idx < len(seeds.masks)
                    else short_starts
                )
            starts = starts[text_idx[starts] == text_idx[starts + length - 1]]
            candidates.append(np.stack([starts, hashes[starts].view(np.int64)]))
        candidates = np.concatenate(candidates, axis=1)
        starts, hashes = candidates[:, np.argsort(candidates[0], kind="stable")]
        hits = to_struct_array(
            seed=hashes, position=starts - np.searchsorted(text_idx, text_idx[starts])
        )
        text_has_seeds = (np.bincount(text_idx[starts], minlength=len(texts)) > 0)[
            text_idx
        ]
        return to_struct_array(
            words=group_into_lists(
                words[text_has_seeds].view(np.int64),
                text_idx[text_has_seeds],
                len(texts),
            ),
            seeds=group_into_lists(hits, text_idx[starts], len(texts)),
        )

    return expand_struct(make_text_udf(hash_texts, _SEEDS_SCHEMA)("text"))


def _find_verified_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    align_hot_seeds: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find and verify overlaps. ``align_hot_seeds`` selects among those found only via hot seeds."""
    n_characters = summarize(benchmark, n="coalesce(sum(length(text)), 0)").first().n
    items = coalesce_for_write(
        benchmark.select("item_id", "text").distinct(), n_characters
    )
    items = items.select("item_id", _extract_seeds(seeds))
    items, n_seeds = materialize_counted(
        items.withColumn("item", F.monotonically_increasing_id()), "size(seeds)"
    )
    item_seeds = items.selectExpr("item", "inline(seeds) AS (seed, item_position)")
    has_short_items = not items.filter(
        f"size(words) BETWEEN 1 AND {seeds.window - 1}"
    ).isEmpty()

    scanned_docs = docs.select(
        "doc_id",
        F.expr(DOCUMENT_KEY).alias("key"),
        _extract_seeds(seeds, _SeedFilter.of(item_seeds, n_seeds), has_short_items),
    )
    candidate_docs = materialize(scanned_docs.filter("size(seeds) > 0"))
    seed_counts = summarize(item_seeds, ["seed"], n="count(*)")
    hot_seeds, n_hot_seeds = materialize_counted(
        coalesce_for_write(
            seed_counts.filter(f"n > {seeds.max_places}"),
            n_seeds // (seeds.max_places + 1),
        )
    )
    rare_seeds = (
        item_seeds.join(hot_seeds, "seed", "anti") if n_hot_seeds else item_seeds
    )
    shifts = _join_on_seeds(
        candidate_docs.selectExpr("key", "inline(seeds)"), Lookup.of_stored(rare_seeds)
    )
    if n_hot_seeds:
        hot_seed_filter = _SeedFilter.of(hot_seeds, n_hot_seeds)
        item_windows, n_windows = materialize_counted(
            _hash_windows(items, "item", seeds, hot_seed_filter)
        )
        shifts = shifts.unionByName(
            align_hot_seeds(
                _hash_windows(
                    candidate_docs,
                    "key",
                    seeds,
                    hot_seed_filter,
                    _SeedFilter.of(item_windows, n_windows),
                ),
                item_windows.toDF("item", "seed", "item_position", "item_previous"),
            )
        )
    item_lookup = Lookup.of_stored(
        project(items, ["item", "item_id"], item_words="words")
    )
    alignments = item_lookup.attach(shifts.distinct(), ["item"], ["key", "shift"])
    return _verify_alignments(
        alignments.join(candidate_docs.drop("seeds"), "key"), seeds
    )


def _join_on_seeds(
    doc_seeds: DataFrame, item_seeds: Lookup, join_keys: tuple[str, ...] = ("seed",)
) -> DataFrame:
    """Join document seeds to item seeds and return each hit's ``key``, ``item`` and ``shift``."""
    hits = item_seeds.attach(doc_seeds, join_keys, ["key", "position"]).filter(
        "item IS NOT NULL"
    )
    return project(hits, ["key", "item"], shift="position - item_position")


def _hash_windows(
    texts: DataFrame,
    key_column: str,
    seeds: SpacedSeeds,
    hot_seed_filter: _SeedFilter,
    window_filter: _SeedFilter | None = None,
) -> DataFrame:
    """Hash the windows around hot seeds.

    Items keep all their hashes, while documents keep only those that pass ``window_filter``. Each
    row has a ``seed``, its ``position`` and the hash of the ``previous`` window under the same
    mask, which is 0 at the start of a text.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].values.to_numpy().view(np.uint64)
            offsets = batch["words"].offsets.to_numpy()
            flat_seeds = batch["seeds"].values
            hot_idx = hot_seed_filter.positions(
                flat_seeds.field("seed").to_numpy().view(np.uint64)
            )
            text_starts = offsets[
                offsets_to_parent_indices(batch["seeds"].offsets.to_numpy())[hot_idx]
            ]
            positions = flat_seeds.field("position").to_numpy()[hot_idx]
            is_start = np.zeros(len(words), bool)
            for lookback in range(seeds.window - seeds.shortest + 1):
                is_start[text_starts + np.maximum(positions - lookback, 0)] = True
            window_starts = np.flatnonzero(is_start)
            for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
                starts = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
                yield hash_window_batch(starts, words, offsets, batch[key_column])

    def hash_window_batch(
        starts: np.ndarray, words: np.ndarray, offsets: np.ndarray, keys: pa.Array
    ) -> pa.RecordBatch:
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        positions = starts - offsets[text_idx]
        n_remaining = offsets[text_idx + 1] - starts
        lengths, hashes = seeds.hash_windows(words, starts)
        in_bounds = lengths <= n_remaining
        if window_filter:
            flat_idx = np.flatnonzero(in_bounds)
            flat_idx = flat_idx[window_filter.positions(hashes.take(flat_idx))]
        else:
            flat_idx = np.flatnonzero(
                in_bounds
                & (lengths == np.minimum(positions + n_remaining, seeds.window))
            )
        previous_hashes = seeds.hash_windows(words, starts - 1)[1] * (positions > 0)
        window_idx = flat_idx % len(starts)
        seed, previous = (
            matrix.take(flat_idx).view(np.int64) for matrix in (hashes, previous_hashes)
        )
        return pa.record_batch(
            [keys.take(text_idx[window_idx]), seed, positions[window_idx], previous],
            schema.names,
        )

    bigint_columns = dict.fromkeys(("seed", "position", "previous"), "bigint(NULL)")
    schema = project(texts, [key_column], **bigint_columns).schema
    return texts.select(key_column, "words", "seeds").mapInArrow(hash_texts, schema)


def _find_all_alignments(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Find all alignments with matching windows, without generating hits that only extend others."""
    contexts = Lookup.of(item_windows.select("seed", "item_previous").distinct())
    run_starts = contexts.attach(windows, ["seed"], ["key", "position"])
    run_starts = run_starts.filter("previous != item_previous OR position = 0")
    return _join_on_seeds(
        run_starts, Lookup.of_stored(item_windows), ("seed", "item_previous")
    )


def _find_one_alignment_per_doc(
    windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Find one alignment per matching document, which is enough to flag it as contaminated."""
    first_occurrences = summarize(
        item_windows, ["seed"], place="min(struct(item, item_position))"
    )
    shifts = _join_on_seeds(
        windows, Lookup.of(first_occurrences.select("seed", "place.*"))
    )
    return shifts.dropDuplicates(["key"])


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Find each alignment's overlaps by comparing item word ``i`` to document word ``i + shift``."""
    aligned_ranges = with_columns(
        alignments,
        doc_from="greatest(shift, 0)",
        item_from="greatest(-shift, 0)",
        length="least(size(words), size(item_words) + shift) - greatest(shift, 0)",
    )
    id_columns = ["key", "doc_id", "item_id"]
    aligned_words = project(
        aligned_ranges,
        [*id_columns, "doc_from", "item_from"],
        item_size="size(item_words)",
        ours="slice(words, int(doc_from + 1), int(length))",
        theirs="slice(item_words, int(item_from + 1), int(length))",
    )

    def extract_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = (
                batch["ours"].values.to_numpy() == batch["theirs"].values.to_numpy()
            )
            bounds = pairwise(batch["ours"].offsets.to_pylist())
            overlaps = [
                (row, *overlap)
                for row, (item_length, span) in enumerate(
                    zip(batch["item_size"].to_pylist(), bounds)
                )
                for overlap in seeds.overlaps(is_match[slice(*span)], item_length)
            ]
            row_idx, starts, *counts = np.array(overlaps, np.int64).reshape(-1, 4).T
            start_positions = (
                batch[column].to_numpy()[row_idx] + starts
                for column in ("doc_from", "item_from")
            )
            columns = [
                *batch.select(id_columns).take(row_idx).columns,
                *start_positions,
                *counts,
            ]
            yield pa.record_batch(columns, names=[*id_columns, *_OVERLAP_COLUMNS])

    schema = project(
        aligned_words, id_columns, **dict.fromkeys(_OVERLAP_COLUMNS, "bigint(NULL)")
    ).schema
    return aligned_words.mapInArrow(extract_overlaps, schema)

"""A distributed table of exact bigram counts, partitioned for exchange clustering.

Units are ranked by descending count and split into blocks of consecutive ranks. Each bigram is
indexed by both of its units, so one task sees all neighbours of a unit. A large vocabulary has
nearly as many distinct bigrams as the corpus has tokens, so they are shuffled as compressed arrays,
with one row per stripe of a block's units.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabforge.execution import materialize, choose_num_partitions
from tabforge.frames import summarize
from tabforge.llm.arrays import (
    group_into_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# (previous units, current units, counts). If counts is None, each pair counts once.
Bigrams = tuple[np.ndarray, np.ndarray, np.ndarray | None]

_MIN_STRIPES = 48
_MERGE_BATCH_SIZE = 1 << 19
_PACKED_SCHEMA = "stripe bigint, size bigint, cells binary"
_NEIGHBOURS_SCHEMA = "rank bigint, repeats double, by_class array<double>, links array<bigint>, n array<bigint>"


@dataclass(frozen=True)
class BigramTable:
    """Sparse bigram counts, keyed by cell ``(2 * rank + side) * len(order) + neighbour``.

    ``side`` is 0 for a preceding neighbour and 1 for a following one. ``order`` maps ranks to
    units, and ``bounds`` holds the rank boundaries of the blocks.
    """

    stripes: DataFrame
    order: np.ndarray
    bounds: np.ndarray
    stripes_per_block: int

    @classmethod
    def count(
        cls,
        df: DataFrame,
        extract_bigrams: Callable[[pa.RecordBatch], Iterable[Bigrams]],
        order: np.ndarray,
        bounds: np.ndarray,
        n_tokens: int,
    ) -> "BigramTable":
        """Apply ``extract_bigrams`` to each batch of ``df`` and materialize the total counts."""
        n_partitions = choose_num_partitions(
            df.sparkSession, n_tokens, 500_000, 10_000_000
        )
        n_units = len(order)
        stripes_per_block = max(_MIN_STRIPES, n_partitions)
        ranks = np.argsort(order)

        def count_by_stripe(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for previous, current, counts in (
                bigrams for batch in batches for bigrams in extract_bigrams(batch)
            ):
                left, right = ranks[previous], ranks[current]
                cells = np.concatenate(
                    [2 * right * n_units + left, (2 * left + 1) * n_units + right]
                )
                cells, counts = _sum_by_cell(
                    cells, None if counts is None else np.tile(counts, 2)
                )
                cell_ranks = cells // (2 * n_units)
                blocks = np.searchsorted(bounds, cell_ranks, "right") - 1
                stripe_ids = blocks * stripes_per_block + cell_ranks % stripes_per_block
                sort_idx = np.argsort(stripe_ids, kind="stable")
                groups = (
                    sort_idx[start:stop]
                    for start, stop in pairwise(_run_offsets(stripe_ids[sort_idx]))
                )
                packed = [
                    _pack(stripe_ids[group[0]], cells[group], counts[group])
                    for group in groups
                ]
                yield pa.RecordBatch.from_pylist(packed)

        partial_counts = df.mapInArrow(count_by_stripe, _PACKED_SCHEMA).repartition(
            n_partitions, "stripe"
        )
        stripes = materialize(
            partial_counts.sortWithinPartitions("stripe").mapInArrow(
                _merge, _PACKED_SCHEMA
            )
        )
        return cls(stripes.coalesce(n_partitions), order, bounds, stripes_per_block)

    def by_class(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the matrix of class transition counts, given the class of each rank."""
        n_units = len(classes)

        def count_transitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_classes**2)
            for _, cells, counts in _unpack(batches):
                rank_sides, neighbours = np.divmod(cells, n_units)
                pairs = (
                    classes[rank_sides >> 1].astype(int) * n_classes
                    + classes[neighbours]
                )
                totals += np.bincount(pairs, counts * (rank_sides & 1), len(totals))
            yield pa.record_batch({"pair": np.arange(len(totals)), "n": totals})

        partial_counts = self.stripes.mapInArrow(
            count_transitions, "pair bigint, n double"
        )
        totals = summarize(partial_counts, ["pair"], n="sum(n)").toArrow()
        matrix = np.zeros(n_classes**2)
        matrix[totals["pair"].to_numpy()] = totals["n"].to_numpy()
        return matrix.reshape(n_classes, n_classes)

    def neighbours(
        self, block: int, classes: np.ndarray, n_classes: int, first_active_rank: int
    ) -> pa.Table:
        """Return neighbour counts for each ``rank`` in a block, sorted by rank.

        ``repeats`` counts how often the unit follows itself. Neighbours from ``first_active_rank``
        up to the unit's own rank may still change class, so they are listed individually in
        ``links`` (``2 * neighbour + side``) with their counts in ``n``. All others are aggregated
        in ``by_class``: preceding neighbours first, then following ones.
        """
        n_units, width = len(classes), 2 * n_classes

        def count_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, cells, counts in _unpack(batches):
                rank_sides, neighbour = np.divmod(cells, n_units)
                rank, side = rank_sides >> 1, rank_sides & 1
                offsets = _run_offsets(rank)
                row_idx = offsets_to_parent_indices(offsets)
                n_rows = len(offsets) - 1
                is_link = (first_active_rank <= neighbour) & (neighbour < rank)
                is_repeat = neighbour == rank
                bins = row_idx * width + side * n_classes + classes[neighbour]
                totals = np.bincount(
                    bins, counts * ~(is_link | is_repeat), n_rows * width
                )
                yield pa.record_batch(
                    {
                        "rank": rank[offsets[:-1]],
                        "repeats": np.bincount(
                            row_idx[is_repeat], counts[is_repeat], n_rows
                        )
                        / 2,
                        "by_class": pa.ListArray.from_arrays(
                            np.arange(n_rows + 1) * width, totals
                        ),
                        "links": group_into_lists(
                            2 * neighbour[is_link] + side[is_link],
                            row_idx[is_link],
                            n_rows,
                        ),
                        "n": group_into_lists(
                            counts[is_link], row_idx[is_link], n_rows
                        ),
                    }
                )

        stripes = self.stripes.filter(f"stripe div {self.stripes_per_block} = {block}")
        return (
            stripes.mapInArrow(count_neighbours, _NEIGHBOURS_SCHEMA)
            .toArrow()
            .sort_by("rank")
        )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.concatenate(
        [[0], 1 + np.flatnonzero(values[1:] != values[:-1]), [len(values)]]
    )


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and the total count of each."""
    if counts is None:
        return np.unique(cells, return_counts=True)
    sort_idx = np.argsort(cells, kind="stable")
    starts = _run_offsets(cells[sort_idx])[:-1]
    return cells[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows of each stripe. Memory use scales with its distinct cells."""
    for stripe, chunks in groupby(_unpack(batches), key=lambda chunk: chunk[0]):
        buffer, n_pending = [], 0
        for _, cells, counts in chunks:
            buffer.append((cells, counts))
            n_pending += len(cells)
            if n_pending > max(_MERGE_BATCH_SIZE, len(buffer[0][0])):
                buffer = [_sum_by_cell(*map(np.concatenate, zip(*buffer)))]
                n_pending = 0
        cells, counts = _sum_by_cell(*map(np.concatenate, zip(*buffer)))
        yield pa.RecordBatch.from_pylist([_pack(stripe, cells, counts)])


def _pack(stripe: int, cells: np.ndarray, counts: np.ndarray) -> dict:
    """Serialize a stripe using delta encoding, byte shuffling and zstd.

    Deltas and counts are small, so most byte planes compress to almost nothing.
    """
    values = np.concatenate([cells[:1], cells[1:] - cells[:-1], counts], dtype=np.int64)
    # ``tobytes`` would copy the transposed view one byte at a time.
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.ravel()
    compressed = pa.compress(byte_planes, "zstd", asbytes=True)
    return {"stripe": int(stripe), "size": len(byte_planes), "cells": compressed}


def _unpack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Deserialize each packed row into ``(stripe, cells, counts)``."""
    for batch in batches:
        for stripe, size, compressed in zip(*batch.columns):
            byte_planes = pa.decompress(compressed.as_buffer(), size.as_py(), "zstd")
            values = np.stack(
                np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1
            )
            deltas, counts = values.view(np.int64).reshape(2, -1)
            yield stripe.as_py(), deltas.cumsum(), counts

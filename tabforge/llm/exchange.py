"""Exchange clustering (Kneser and Ney 1993) over a distributed table of bigram counts.

Each unit in turn moves to the class that maximizes the likelihood of the class bigram model.
Units are processed in blocks. Tasks aggregate each unit's neighbours by class, except for the few
that may be reassigned before the unit is processed, which are listed individually. Every move is
therefore exact, the likelihood never decreases, and the bigram table stays on the cluster. Spark
prefetches the next block while the driver processes the current one.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabforge.execution import run_in_parallel
from tabforge.llm.arrays import lengths_to_offsets
from tabforge.llm.bigrams import Bigrams, BigramTable

# A block can grow to 16 * BLOCK_UNITS units as long as it has at most BLOCK_TOKENS tokens. This
# limits how much is collected to the driver at once and does not affect the result.
BLOCK_UNITS = 1024
BLOCK_TOKENS = 1 << 22
BOUNDARY = 0
_MIN_GAIN = 1e-6
_EPSILON = 1e-100
_CORRECTION_SIGNS = np.array([1.0, 1, -1, -1, -2, 2])


def cluster_units(
    bigrams: DataFrame, unit_counts: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Run :func:`cluster` on ``(previous, unit, n)`` bigram counts and return each unit's class."""

    def read_bigrams(batch: pa.RecordBatch) -> Iterable[Bigrams]:
        yield tuple(batch[name].to_numpy() for name in ("previous", "unit", "n"))

    return cluster(bigrams, read_bigrams, unit_counts, n_classes, max_sweeps)[0]


def cluster(
    df: DataFrame,
    read_bigrams: Callable[[pa.RecordBatch], Iterable[Bigrams]],
    unit_counts: np.ndarray,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each unit and the matrix of class bigram counts.

    ``read_bigrams`` extracts the bigrams from a batch of ``df``. Class ``BOUNDARY`` is reserved for
    unit ``BOUNDARY``. Other units are initially assigned round-robin by descending count. A unit
    that never occurs, or that gains nothing by moving, keeps its class.
    """
    order = np.append(BOUNDARY, 1 + np.argsort(-unit_counts[1:], kind="stable"))
    bounds = _block_bounds(unit_counts[order])
    table = BigramTable.count(df, read_bigrams, order, bounds, int(unit_counts.sum()))
    classes = np.full(len(order), BOUNDARY, np.min_scalar_type(n_classes))
    classes[1:] = 1 + np.arange(len(order) - 1) % (n_classes - 1)
    pairs = table.by_class(classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        prefetched = table.neighbours(0, previous_classes, n_classes, 0)
        for block in range(1, len(bounds) - 1):
            prefetched, _ = run_in_parallel(
                df.sparkSession,
                partial(
                    table.neighbours,
                    block,
                    classes.copy(),
                    n_classes,
                    bounds[block - 1],
                ),
                partial(exchange, prefetched, classes, pairs),
            )
        exchange(prefetched, classes, pairs)
        if np.array_equal(previous_classes, classes):
            break
    return classes[np.argsort(order)].astype(int), pairs


def exchange(block: pa.Table, classes: np.ndarray, pairs: np.ndarray) -> None:
    """Move each unit in a block from :meth:`BigramTable.neighbours` to its best class.

    Updates ``classes`` and ``pairs`` in place.
    """
    n_classes, terms = len(pairs), _xlogx(pairs)
    for batch in block.to_batches():
        fixed_counts = batch["by_class"].flatten().to_numpy().reshape(-1, 2 * n_classes)
        links, counts = (batch[name].flatten().to_numpy() for name in ("links", "n"))
        neighbour_ranks = links >> 1
        side_offsets = (links & 1) * n_classes
        offsets = lengths_to_offsets(batch["links"].value_lengths().to_numpy()).tolist()
        units = zip(batch["rank"].to_pylist(), batch["repeats"].to_pylist())
        for row, (rank, repeats) in enumerate(units):
            class_id = int(classes[rank])
            link_slice = slice(offsets[row], offsets[row + 1])
            if class_id == BOUNDARY:
                continue
            bins = side_offsets[link_slice] + classes[neighbour_ranks[link_slice]]
            class_counts = fixed_counts[row] + np.bincount(
                bins, counts[link_slice], 2 * n_classes
            )
            before = class_counts[:n_classes]
            after = class_counts[n_classes:]
            _add_unit(pairs, terms, class_id, -before, -after, -repeats)
            gains = _likelihood_gains(pairs, terms, before, after, repeats)
            gains[BOUNDARY] = -np.inf
            best_class = gains.argmax()
            if gains[best_class] > gains[class_id] + _MIN_GAIN:
                classes[rank] = class_id = best_class
            _add_unit(pairs, terms, class_id, before, after, repeats)


def _block_bounds(counts: np.ndarray) -> np.ndarray:
    """Return the block boundaries as ranks, given the token count of each rank."""
    totals, bounds = lengths_to_offsets(counts), [0]
    while (start := bounds[-1]) < len(counts):
        n_units = (
            np.searchsorted(totals, totals[start] + BLOCK_TOKENS, "right") - 1 - start
        )
        bounds.append(
            min(start + np.clip(n_units, BLOCK_UNITS, 16 * BLOCK_UNITS), len(counts))
        )
    return np.array(bounds)


def _add_unit(
    pairs: np.ndarray,
    terms: np.ndarray,
    class_id: int,
    before: np.ndarray,
    after: np.ndarray,
    repeats: float,
) -> None:
    """Add a unit's bigram counts to a class, keeping ``terms`` equal to ``_xlogx(pairs)``."""
    row, column = pairs[class_id], pairs[:, class_id]
    row += after
    column += before
    row[class_id] += repeats
    terms[class_id], terms[:, class_id] = _xlogx(row), _xlogx(column)


def _likelihood_gains(
    pairs: np.ndarray,
    terms: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    repeats: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class."""
    ones = np.ones(len(pairs))
    diagonal = pairs.diagonal()
    row_gains = (_xlogx(pairs + after) - terms) @ ones
    column_gains = ones @ (_xlogx(pairs + before[:, None]) - terms)
    sizes = pairs @ ones + before
    outgoing = diagonal + after
    incoming = diagonal + before
    new_diagonal = outgoing + before + repeats
    new_sizes = sizes + (after @ ones + repeats)
    corrections = _xlogx(
        np.array([new_diagonal, diagonal, outgoing, incoming, new_sizes, sizes])
    )
    return row_gains + column_gains + _CORRECTION_SIGNS @ corrections


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(counts + _EPSILON)

"""Exact Hamming neighbour search over 64-bit fingerprints with VP-trees (Yianilos 1993).

By the triangle inequality, if two fingerprints are within distance r of each other, their distances
to any vantage point differ by at most r. The top-level tree uses this to partition the data into
shards that overlap by r at every boundary, so each close pair shares at least one shard. Within a
shard, partitioning continues recursively and the same bound prunes branches during the search.

The overlap replicates about a fifth of the fingerprints at each level. For n fingerprints in shards
of size m, each 8-byte value has a replication factor of about (n / m) ** (1 / 3).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize, choose_num_partitions
from tabforge.frames import project, union_by_name, summarize
from tabforge.operators.lookup import Lookup

MAX_SHARD_SIZE = 1 << 20
SAMPLE_SIZE = 1 << 14
MAX_DEPTH_PER_PASS = 12

_MIN_POINTS_PER_SHARD = 4096
_MAX_CHILD_FRACTION = 0.6
_CANDIDATES = 4
_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 4096


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Each
    shard emits a spanning forest of its pairs, so the edge count never exceeds the shard size.
    Sampling only affects shard boundaries. Oversized shards are split again for as long as
    splitting reduces their size.
    """
    n_rows = largest_size = fingerprints.count()
    n_shards = choose_num_partitions(
        fingerprints.sparkSession, n_rows, _MIN_POINTS_PER_SHARD, max_shard_size
    )
    target_size = max(1, min(n_rows / n_shards, max_shard_size / 2))
    pending_df = project(fingerprints, ["fingerprint"], shard="0L")
    shard_dfs = []
    while largest_size > (max_shard_size if shard_dfs else target_size):
        depth = min(
            math.ceil(math.log(target_size / largest_size, _MAX_CHILD_FRACTION)),
            MAX_DEPTH_PER_PASS,
        )
        tree = ShardTree.fit(
            _sample_fingerprints(pending_df, n_rows),
            depth,
            max_distance,
            seed=len(shard_dfs),
        )
        routed_df = materialize(tree.route(pending_df))
        sizes_df = summarize(routed_df, ["shard"], size="count(*)")
        oversized_shards = Lookup.of(
            sizes_df.filter(f"size > {max_shard_size} AND size < {largest_size}")
        )
        flagged_df = oversized_shards.attach(routed_df, ["shard"], ["fingerprint"])
        shard_dfs.append(flagged_df.filter("size IS NULL").drop("size"))
        pending_df = flagged_df.filter("size IS NOT NULL").drop("size")
        n_rows, largest_size = summarize(
            oversized_shards.table,
            n_rows="coalesce(sum(size), 0)",
            largest="coalesce(max(size), 0)",
        ).first()

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        points = np.unique(shard["fingerprint"].to_numpy().view(np.uint64))
        roots = _component_roots(points, max_distance)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        values = points.view(np.int64)
        return pa.table({"a": values[roots[non_roots]], "b": values[non_roots]})

    return (
        union_by_name(shard_dfs or [pending_df])
        .groupBy("shard")
        .applyInArrow(build_spanning_forest, "a bigint, b bigint")
    )


@dataclass(frozen=True)
class ShardTree:
    """A complete vantage-point tree in 1-indexed heap order. Points with distance > radius go to
    the outer child, and points with distance <= radius + ``overlap`` go to the inner child.
    """

    vantages: np.ndarray
    radii: np.ndarray
    overlap: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, overlap: int, seed: int
    ) -> "ShardTree":
        """Fit each node with the candidate vantage point that minimizes its larger child."""
        rng = np.random.default_rng(seed)
        vantages = rng.integers(0, 2**64, 2**depth, np.uint64)
        radii = np.full(2**depth, (63 - overlap) // 2)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points) >= 4 * _CANDIDATES:
                candidates = [vantages[node], *rng.choice(points, _CANDIDATES)]
                _, radii[node], vantages[node] = min(
                    (*_best_radius(points, vantage, overlap), vantage)
                    for vantage in candidates
                )
            distances = _distances(points, vantages[node])
            points_by_node[2 * node] = points[distances <= radii[node] + overlap]
            points_by_node[2 * node + 1] = points[distances > radii[node]]
        return cls(vantages, radii, overlap)

    def route(self, df: DataFrame) -> DataFrame:
        """Emit each ``fingerprint`` once per leaf it reaches, hashing the leaf into ``shard``."""

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch["fingerprint"].to_numpy().view(np.uint64)
                indices = np.arange(len(points))
                nodes = np.ones(len(points), np.int64)
                for _ in range(len(self.radii).bit_length() - 1):
                    margins = (
                        _distances(points[indices], self.vantages[nodes])
                        - self.radii[nodes]
                    )
                    is_inner = margins <= self.overlap
                    is_outer = margins > 0
                    indices = np.concatenate([indices[is_inner], indices[is_outer]])
                    nodes = np.concatenate(
                        [2 * nodes[is_inner], 2 * nodes[is_outer] + 1]
                    )
                yield batch.take(indices).append_column("leaf", pa.array(nodes))

        leaves_df = df.select("fingerprint", "shard").mapInArrow(
            assign_leaves, "fingerprint bigint, shard bigint, leaf bigint"
        )
        return project(leaves_df, ["fingerprint"], shard="xxhash64(shard, leaf)")


def close_pairs(
    points: np.ndarray, max_distance: int, queries: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield all point-point and query-point pairs within ``max_distance`` as (2, n) arrays.

    Self-pairs are excluded. The tree is built during a single traversal shared by all queries.
    """
    queries = points[:0] if queries is None else queries
    if len(points) <= _LEAF_SIZE:
        queries = np.concatenate([points, queries])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            matches = np.flatnonzero(_distances(batch[:, None], points) <= max_distance)
            pairs = np.stack(
                [batch[matches // len(points)], points[matches % len(points)]]
            )
            yield pairs[:, pairs[0] != pairs[1]]
        return
    vantage = points[len(points) // 2]
    mid = len(points) // 2
    distances = _distances(points, vantage)
    query_distances = _distances(queries, vantage)
    order = np.argsort(distances, kind="stable")
    points = points[order]
    distances = distances[order]

    def is_in_range(others: np.ndarray, shell: np.ndarray) -> np.ndarray:
        return (others >= int(shell[0]) - max_distance) & (
            others <= int(shell[-1]) + max_distance
        )

    inner, outer = distances[:mid], distances[mid:]
    yield from close_pairs(
        points[:mid], max_distance, queries[is_in_range(query_distances, inner)]
    )
    outer_queries = np.concatenate(
        [
            queries[is_in_range(query_distances, outer)],
            points[:mid][is_in_range(inner, outer)],
        ]
    )
    yield from close_pairs(points[mid:], max_distance, outer_queries)


def _component_roots(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each point's connected component. ``points`` must be sorted."""
    roots = np.arange(len(points))
    for pair_arrays in batched(close_pairs(points, max_distance), 128):
        pairs = roots[np.searchsorted(points, np.concatenate(pair_arrays, axis=1))]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            pairs = roots[pairs]
    return roots


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ others).view(np.int8)


def _best_radius(
    points: np.ndarray, vantage: np.uint64, overlap: int
) -> tuple[int, int]:
    """Return the minimum size of the larger child and the radius that achieves it."""
    n_within = np.bincount(_distances(points, vantage), minlength=65 + overlap).cumsum()
    larger_child_sizes = np.maximum(n_within[overlap:], len(points) - n_within[:65])
    return int(larger_child_sizes.min()), int(larger_child_sizes.argmin())


def _sample_fingerprints(df: DataFrame, n_rows: int) -> np.ndarray:
    """Return a deterministic, hash-based sample of at most ``SAMPLE_SIZE`` fingerprints."""
    row_hash = F.xxhash64("fingerprint", "shard")
    sampled_df = df.filter(
        F.pmod(row_hash, F.lit(math.ceil(n_rows / SAMPLE_SIZE))) == 0
    )
    sample = sampled_df.orderBy(row_hash).limit(SAMPLE_SIZE).toArrow()
    return sample["fingerprint"].to_numpy().view(np.uint64)

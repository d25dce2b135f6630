"""Tests for SimHash fingerprints, vantage-point tree search and connected components."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tabforge.frames import create_local_df
from tabforge.llm import vantage
from tabforge.llm.components import connected_components
from tabforge.llm.queries import group_near_duplicates
from tabforge.llm.simhash import SimHash
from tabforge.operators import lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_pairs(fingerprints, max_distance):
    points = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    )
    return {(int(points[i]), int(points[j])) for i, j in pair_indices if i < j}


def compute_reference_groups(pairs):
    groups = {}
    for a, b in pairs:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return groups


def compute_reference_result(rows):
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    groups = compute_reference_groups(compute_reference_pairs(fingerprints, 2))
    for row, fingerprint in zip(rows, fingerprints):
        ids = [
            other[0]
            for other, value in zip(rows, fingerprints)
            if value in groups.get(fingerprint, [fingerprint])
        ]
        yield row[0], fingerprint, min(
            (i for i in ids if i is not None), default=None
        ), len(ids)


def generate_clustered_points(n_points):
    rng, points = random.Random(1), {0, 2**64 - 1}
    while len(points) < n_points:
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 5, 60])):
            points.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
    return sorted(points)


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_vp_tree_pairs_match_brute_force(distance):
    points = generate_clustered_points(3000)
    pairs = np.concatenate(
        list(vantage.close_pairs(np.array(points, np.uint64), distance)), axis=1
    )
    assert set(
        map(tuple, np.sort(pairs, axis=0).T.tolist())
    ) == compute_reference_pairs(points, distance)


def test_triangle_inequality_prunes_most_comparisons(monkeypatch):
    counts = Counter()
    original_distances = vantage._distances

    def distances_spy(points, others):
        counts["distances"] += np.broadcast(points, others).size
        return original_distances(points, others)

    monkeypatch.setattr(vantage, "_distances", distances_spy)
    list(
        vantage.close_pairs(
            np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64), 2
        )
    )
    assert counts["distances"] < 0.1 * 50_000**2 / 2


def test_recursive_shard_splitting_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(vantage, "MAX_DEPTH_PER_PASS", 3)
    monkeypatch.setattr(vantage, "SAMPLE_SIZE", 50)
    points = generate_clustered_points(2000)
    signed_rows = np.array(points, np.uint64).view(np.int64).reshape(-1, 1).tolist()
    edges_df = vantage.hamming_links(
        create_local_df(spark, signed_rows, "fingerprint bigint"), 2, 150
    )
    actual = compute_reference_groups(
        (a % 2**64, b % 2**64) for a, b in edges_df.collect()
    )
    assert actual == compute_reference_groups(compute_reference_pairs(points, 2))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(200)] + [(-1, -i) for i in range(2, 200)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    with_self_loop_df = create_local_df(spark, [*edges, (500, 500)], "a long, b long")
    rows = connected_components(with_self_loop_df).collect()
    actual = {
        node: frozenset(n for n, other in rows if other == label)
        for node, label in rows
    }
    assert actual == compute_reference_groups(edges) and len(rows) == len(actual)


def test_edge_case_rows_and_skewed_group_match_brute_force(
    spark, odd, empty, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    base_text = generate_text(1, 1500)
    rows = [(i, base_text.upper()) for i in range(60)]
    rows += [(60, "two words"), (61, "just these four words")]
    rows += [(100 + i, f"{base_text} {generate_text(i, i)}") for i in range(40)]
    docs_df = odd.unionByName(
        create_documents_df(spark, rows), allowMissingColumns=True
    )
    actual = [
        (i, fingerprint % 2**64, *rest)
        for i, fingerprint, *rest in SimHash().group(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        compute_reference_result([*EDGE_CASE_ROWS, *rows])
    )
    assert (
        len({fingerprint for _, fingerprint, component, _ in actual if component == 0})
        > 1
    )
    assert SimHash().group(empty).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_drop_duplicates_keeps_one_row_per_group(
    odd, empty, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    duplicates = {(902, ""), (903, EDGE_CASE_ROWS[2][1]), (None, None)}
    expected = {row for row in odd.collect() if row[:2] not in duplicates}
    assert sort_rows(SimHash().drop_duplicates(odd).collect()) == sort_rows(expected)
    assert SimHash().drop_duplicates(empty).isEmpty()


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    deduplicated_df = SimHash().drop_duplicates(
        create_documents_df(spark, [generate_text(i % 20, 60) for i in range(30)])
    )
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))


def test_job_matches_brute_force(spark, tables, delivered):
    rows = [(doc_id, row["text"]) for doc_id, row in delivered.items()]
    expected = [
        (i, f"{fingerprint:016x}", *rest)
        for i, fingerprint, *rest in compute_reference_result(rows)
    ]
    assert sort_rows(group_near_duplicates(spark, tables).collect()) == sort_rows(
        expected
    )

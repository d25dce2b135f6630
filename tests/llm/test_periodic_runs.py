"""Repeated-passage removal on long periodic runs. The corrupted runs are synthetic."""

import random
from collections import Counter

import numpy as np

from tabforge.llm.anchors import FIELD_BITS, _find_segments, find_candidate_segments
from tabforge.llm.repeats import remove_repeats
from tests.llm.corpus import create_documents_df, generate_text


def compute_retained_bytes(texts: list[bytes], window_size: int = 200) -> list[bytes]:
    counts = Counter(
        t[i : i + window_size] for t in texts for i in range(len(t) - window_size + 1)
    )
    results = []
    for text in texts:
        retained, removed_until = bytearray(), 0
        for offset, byte in enumerate(text):
            if counts[text[offset : offset + window_size]] > 1:
                removed_until = offset + window_size
            if offset >= removed_until:
                retained.append(byte)
        results.append(bytes(retained))
    return results


def test_corrupted_runs_and_excerpts_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for n, pattern in enumerate(
        ["a", "xy", "é-", "12345", "=+= ~~|", "0" * 30 + "1", " "]
    ):
        run = list(pattern * 5000)
        for offset in rng.sample(range(1000, len(run)), 12):
            run[offset] = rng.choice("QRSTUVW")
        texts.append(generate_text(n, 30) + "".join(run) + generate_text(100 + n, 30))
        texts += [
            generate_text(200 + n, 20) + (pattern * 200)[:size] + "#"
            for size in (120, 200)
        ]
    texts += ["b" * 300_000, "c" * 200, "d" * 201]
    actual = sorted(
        remove_repeats(create_documents_df(spark, texts))
        .select("doc_id", "kept")
        .collect()
    )
    assert [row.kept for row in actual] == compute_retained_bytes(
        [text.encode() for text in texts]
    )


def test_single_byte_run_does_not_create_a_segment_per_byte(spark):
    docs_df = create_documents_df(spark, [f"before{'-' * 2_000_000}after"])
    assert find_candidate_segments(docs_df, 200, 80).count() < 600
    (result,) = remove_repeats(docs_df).collect()
    assert (result.spans, result.kept) == ([(6, 2_000_006)], b"beforeafter")


def test_run_does_not_extend_before_chunk_start():
    chunk = np.frombuffer(b"12345" * 2000, np.uint8)
    chunk_offset = 100
    hashes = chunk[:-79].astype(np.int64) << 32
    _, positions, _ = _find_segments(
        chunk, hashes, np.array([-chunk_offset, len(chunk)]), 200, 80
    )
    assert (positions >> 2 * FIELD_BITS).min() == chunk_offset and len(positions) < 10

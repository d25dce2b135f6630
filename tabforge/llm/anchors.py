"""Minimizer-based selection of candidate segments for suffix comparison.

The anchor (minimizer) of each ``min_bytes`` window is its ``anchor_bytes`` substring with the
smallest hash. Identical windows have the same anchor at the same offset. Consecutive windows that
share an anchor form a segment, and a segment with a unique anchor cannot contain a duplicate. Only
hashes are therefore shuffled for the full corpus; text is shuffled only for candidate segments.

A periodic run, such as padding, produces a new anchor every period. Its segments just repeat the
preceding bytes, so they are marked as duplicates locally and merged into longer spans.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.frames import project, summarize
from tabforge.llm.arrays import SliceHasher, byte_view, lengths_to_offsets
from tabforge.llm.documents import DOCUMENT_KEY

# A byte span of a document. A non-null ``segment`` still needs comparing, starting at offset
# ``anchor_at`` within it. A null ``segment`` marks a known duplicate.
SEGMENTS_SCHEMA = (
    "key string, start bigint, end bigint, anchor_at bigint, segment binary"
)
_SEGMENTS_TYPE = pa.struct(
    {
        "key": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor_at": pa.int64(),
        "segment": pa.binary(),
    }
)

# The ``place`` column bit-packs a segment's location (start, length, anchor offset) as one integer.
FIELD_BITS = 14
_RESOLVED_MARKER = (1 << FIELD_BITS) - 1
_JOINED_WINDOWS = 4096
_MIN_PERIOD_OCCURRENCES = 256
_WINDOWS_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 20_000


def find_candidate_segments(
    docs: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, as ``SEGMENTS_SCHEMA`` rows."""
    # Use two integers as a surrogate key; the document key would double the size of an anchor row.
    join_keys = {"id": "bigint(nvl(doc_id, 0))", "digest": f"xxhash64({DOCUMENT_KEY})"}
    texts_df = project(docs, ["text"], key=DOCUMENT_KEY, **join_keys)
    # An anchor's shuffle key depends on its batch, so sort to get the same batches on task retry.
    sorted_df = texts_df.select(*join_keys, "text").sortWithinPartitions(*join_keys)
    anchors_df = sorted_df.mapInArrow(
        lambda batches: _select_anchors(batches, min_bytes, anchor_bytes),
        "id bigint, digest bigint, place bigint, anchor bigint, is_shared boolean",
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor"))
    shared_df = anchors_df.withColumn("company", anchor_count).where(
        "is_shared OR company > 1"
    )
    locations_df = summarize(
        shared_df, join_keys, places="sort_array(collect_set(place))"
    )
    return texts_df.join(locations_df, list(join_keys)).mapInArrow(
        _extract_segments, SEGMENTS_SCHEMA
    )


def _select_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one anchor row per segment.

    Only an anchor's first occurrence in a batch keeps its hash, for matching across batches. The
    rest are already known to be shared and get salted keys to avoid shuffle skew.
    """
    hasher = SliceHasher()
    for batch in batches:
        data, offsets = byte_view(batch["text"].fill_null(""))
        parts = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
            chunk = data[start : start + _WINDOWS_PER_BATCH + min_bytes - 1]
            hasher.load(chunk)
            n_anchors = len(chunk) - anchor_bytes + 1
            hashes = hasher.between(slice(n_anchors), slice(anchor_bytes, None)).view(
                np.int64
            )
            parts.append(
                _find_segments(chunk, hashes, offsets - start, min_bytes, anchor_bytes)
            )
        doc_idx, locations, anchors = np.concatenate(parts, axis=1)
        anchor_series = pd.Series(anchors)
        columns = {name: batch[name].to_numpy()[doc_idx] for name in ("id", "digest")}
        columns |= {
            "place": locations,
            "anchor": np.where(
                anchor_series.duplicated(),
                columns["digest"] + np.arange(len(doc_idx)),
                anchors,
            ),
            "is_shared": anchor_series.duplicated(keep=False).to_numpy(),
        }
        yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)


def _find_segments(
    chunk: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
) -> np.ndarray:
    """Return the document index, packed location and anchor hash of each segment in a byte chunk.

    ``hashes`` covers every candidate anchor in the chunk; ``offsets`` are relative to its start.
    """
    n_candidates = min_bytes - anchor_bytes + 1
    # Store the position in the low 32 bits so that ties resolve to a window's leftmost anchor.
    minimizers = (hashes & -(1 << 32)) | np.arange(len(hashes))
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    changes = 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
    bounds = np.unique(
        np.concatenate([offsets, window_limits, changes]).clip(0, len(minimizers))
    )
    doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    within_doc = bounds[:-1] < window_limits[doc_idx]
    starts = bounds[:-1][within_doc]
    stops = bounds[1:][within_doc]
    doc_idx = doc_idx[within_doc]
    anchors = minimizers[starts] & 0xFFFFFFFF
    ends = stops - 1 + min_bytes
    anchor_gaps = anchors - np.roll(anchors, 1)
    is_repeat = (np.diff(doc_idx, prepend=-1) == 0) & (
        hashes[anchors] == np.roll(hashes[anchors], 1)
    )
    in_bounds = starts - anchor_gaps >= offsets[doc_idx].clip(0)
    periods = _verify_periods(
        chunk, starts, ends, anchor_gaps * (is_repeat & in_bounds)
    )

    is_periodic = periods > 0
    extends_run = (
        is_periodic
        & np.roll(is_periodic, 1)
        & (np.diff(starts // _JOINED_WINDOWS, prepend=-1) == 0)
    )
    run_starts = np.flatnonzero(~extends_run)
    doc_idx = doc_idx[run_starts]
    anchor_offsets = np.where(is_periodic, _RESOLVED_MARKER, anchors - starts)[
        run_starts
    ]
    starts = np.minimum.reduceat(starts - periods, run_starts)
    ends = np.maximum.reduceat(ends, run_starts)
    locations = (
        (starts - offsets[doc_idx]) << FIELD_BITS | (ends - starts)
    ) << FIELD_BITS | anchor_offsets
    return np.stack([doc_idx, locations, hashes[anchors[run_starts]]])


def _verify_periods(
    chunk: np.ndarray, starts: np.ndarray, ends: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each segment's candidate period if the same bytes occur one period earlier, else 0.

    Each distinct period costs a pass over the chunk, so rare ones are left to the suffix sort.
    """
    periods = np.zeros_like(candidates)
    for period in np.flatnonzero(
        np.bincount(candidates[candidates > 0]) >= _MIN_PERIOD_OCCURRENCES
    ):
        cum_mismatches = lengths_to_offsets(chunk[period:] != chunk[:-period])
        idx = np.flatnonzero(candidates == period)
        periods[
            idx[
                cum_mismatches[starts[idx] - period]
                == cum_mismatches[ends[idx] - period]
            ]
        ] = period
    return periods


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each document's segments at the packed locations in ``places``.

    Two copies per batch are enough to detect both the duplicate and any partial matches, so
    further copies are emitted without their bytes.
    """

    def iter_segments() -> Iterator[tuple]:
        for batch in batches:
            for key, text, locations in zip(
                batch["key"].to_pylist(), batch["text"], batch["places"]
            ):
                data = (text.as_py() or "").encode()
                for location in locations.values.to_numpy().tolist():
                    packed_span, anchor_offset = divmod(location, 1 << FIELD_BITS)
                    start, length = divmod(packed_span, 1 << FIELD_BITS)
                    segment = (
                        None
                        if anchor_offset == _RESOLVED_MARKER
                        else data[start : start + length]
                    )
                    yield key, start, start + length, anchor_offset, segment

    for segment_batch in batched(iter_segments(), _ROWS_PER_BATCH):
        segment_counts, rows = Counter(), []
        for row in segment_batch:
            segment_counts[row[-1]] += 1
            rows.append(row if segment_counts[row[-1]] <= 2 else (*row[:-1], None))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _SEGMENTS_TYPE))

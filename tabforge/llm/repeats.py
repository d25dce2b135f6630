"""Exact substring deduplication (Lee et al. 2022): remove all long substrings repeated in a corpus.

The suffix array is sparse: it holds only suffixes that start at shared anchors (see ``anchors``),
which Spark buckets by anchor. Each task sorts its buckets twice, forward and backward from the
anchor. Two segments share a window if and only if they match far enough in both directions.

Buckets can be heavily skewed, for example by a licence quoted in a third of all documents. Such a
bucket is salted into parts of bounded size. Each part is deduplicated and goes through another pass
with longer anchors, which separate different contexts. This repeats until no bucket is skewed, so
no duplicates are missed.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabforge.execution import materialize, materialize_counted
from tabforge.frames import with_columns, project, union_by_name, summarize
from tabforge.llm.anchors import find_candidate_segments
from tabforge.llm.arrays import (
    byte_view,
    group_into_lists,
    offsets_to_parent_indices,
    to_struct_array,
)
from tabforge.llm.documents import DOCUMENT_KEY, coalesce_for_write, text_slices
from tabforge.llm.suffix_sort import MAX_BYTES, Suffixes
from tabforge.operators.lookup import Lookup

MAX_WINDOW_BYTES = 4096

# Maximum number of pieces a segment is split into per pass, by window distance from the anchor.
_FAN_OUT = 5
_SORT_BATCH_BYTES = 1 << 21
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
)


@dataclass(frozen=True)
class RepeatSettings:
    """``min_bytes`` is the minimum repeat length. ``bucket_size`` only affects partitioning."""

    min_bytes: int = 200
    bucket_size: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
        if not 2 <= self.bucket_size <= MAX_BYTES // (8 * self.min_bytes):
            raise ValueError(
                "a bucket must hold two segments, and be small enough to sort at once"
            )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated substrings from each document.

    Returns ``doc_id``, the UTF-8 size ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, so no tie-breaking is needed; they may
    overlap but never cross documents. Spans are maximal ranges with a ``start`` and an exclusive
    ``end``. They may split a multibyte character, which is why ``kept`` is binary.

    Null texts are treated as empty, and long texts are never truncated. Each row is a separate
    document regardless of its id, so duplicate rows lose their text. Other columns are ignored.
    """
    with _shuffle_cleanup_enabled(docs.sparkSession):
        spans = _find_repeated_spans(docs, settings)
    packed_span = "shiftleft(start, 32) | end"
    spans_by_doc = summarize(
        spans, ["key"], stretches=f"sort_array(collect_set({packed_span}))"
    )
    texts = project(docs, ["doc_id", "text"], key=DOCUMENT_KEY)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, text_slice in text_slices(batch["text"]):
                rows = batch.slice(start, len(text_slice))
                columns = [rows["doc_id"], *_without(text_slice, rows["stretches"])]
                yield pa.record_batch(columns, schema=arrow_schema)

    return texts.join(spans_by_doc, "key", "left").mapInArrow(remove_spans, schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files after each checkpoint, to limit disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _find_repeated_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return possibly overlapping ``(key, start, end)`` spans that together cover all repeats."""
    window = settings.min_bytes
    anchor_bytes = math.ceil(0.4 * window)
    candidates, n_rows = materialize_counted(
        find_candidate_segments(docs, window, anchor_bytes)
    )
    span_dfs = [candidates.where("segment IS NULL").select("key", "start", "end")]
    segments = candidates.where("segment IS NOT NULL").drop("end")
    while True:
        anchor = f"xxhash64({len(span_dfs)}, substring(segment, int(anchor_at + 1), {anchor_bytes}))"
        anchored = with_columns(segments, anchor=anchor)
        sizes = summarize(
            anchored, ["anchor"], n_parts=f"ceil(count(*) / {settings.bucket_size})"
        )
        skewed_anchors = Lookup.of(
            coalesce_for_write(sizes.where("n_parts > 1"), n_rows)
        )
        salted = with_columns(
            skewed_anchors.attach(anchored, ["anchor"], ["key", "start"]),
            bucket="anchor ^ pmod(xxhash64(key, start), coalesce(n_parts, 1))",
        )
        span_dfs.append(
            materialize(_compare_segments(salted, window, window - anchor_bytes))
        )
        if skewed_anchors.table.isEmpty():
            return union_by_name(span_dfs)
        n_leads = math.ceil((window - anchor_bytes + 1) / _FAN_OUT)
        segments, n_rows = materialize_counted(
            _split_skewed_buckets(salted.where("n_parts > 1"), window, n_leads)
        )
        anchor_bytes = window - n_leads + 1


def _split_skewed_buckets(skewed: DataFrame, window: int, n_leads: int) -> DataFrame:
    """Deduplicate segments per bucket and split them into pieces of at most ``n_leads`` windows.

    A window's lead is the distance from its start to the anchor. Windows with similar leads share
    a longer substring, which becomes their new anchor. Identical windows have the same lead, so
    they get the same anchor.
    """
    distinct = summarize(
        skewed, ["bucket", "anchor_at", "segment"], one="min(struct(key, start))"
    )
    reanchored = with_columns(
        distinct.select("one.*", "anchor_at", "segment"),
        new_anchor=f"explode(sequence(anchor_at, 0L, -{n_leads}L))",
    )
    pieces = with_columns(reanchored, skip=f"greatest(new_anchor - {n_leads - 1}, 0)")
    return project(
        pieces.where(f"skip + {window} <= length(segment)"),
        ["key"],
        start="start + skip",
        anchor_at="new_anchor - skip",
        segment=f"substring(segment, int(skip + 1), int(new_anchor - skip + {window}))",
    )


def _compare_segments(segments: DataFrame, window: int, max_lead: int) -> DataFrame:
    """Return the span of each segment covered by windows that are duplicated within its bucket."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_bucket(
            batches, _SORT_BATCH_BYTES // (window + max_lead)
        ):
            min_leads, max_leads = _repeated_lead_bounds(batch, window, max_lead)
            anchors = batch["start"].to_numpy() + batch["anchor_at"].to_numpy()
            spans = {"start": anchors - max_leads, "end": anchors - min_leads + window}
            yield pa.record_batch({"key": batch["key"], **spans}).filter(max_leads >= 0)

    by_bucket = segments.select("bucket", "key", "start", "anchor_at", "segment")
    by_bucket = by_bucket.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(find_spans, "key string, start bigint, end bigint")


def _batch_by_bucket(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted rows into batches of about ``n_rows`` without splitting a bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            rows = pa.concat_batches([*pending, batch.slice(start, n_rows)])
            buckets = rows["bucket"].to_numpy()
            n_complete = int(np.searchsorted(buckets, buckets[-1]))
            if n_complete:
                yield rows.slice(0, n_complete)
            pending = [rows.slice(n_complete)]
    yield from pending


def _repeated_lead_bounds(
    batch: pa.RecordBatch, window: int, max_lead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max lead of each segment's repeated windows, or -1 if it has none."""
    data, offsets = byte_view(batch["segment"])
    anchor_offsets = batch["anchor_at"].to_numpy()
    buckets = batch["bucket"].to_numpy()
    anchors = offsets[:-1] + anchor_offsets
    forward = Suffixes(data, anchors, offsets[1:] - anchors, buckets).sort()
    backward = Suffixes(
        data[::-1].copy(), len(data) - anchors, anchor_offsets, buckets
    ).sort()

    def group_by_prefix(
        order: np.ndarray, lcp_lengths: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(lcp_lengths < n_bytes)
        return group_ids

    min_leads, max_leads = np.full((2, len(batch)), -1)
    for lead in range(max_lead + 1):
        keys = group_by_prefix(*backward, lead) << 32 | group_by_prefix(
            *forward, window - lead
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[inverse] > 1
        min_leads[is_repeated & (min_leads < 0)] = lead
        max_leads[is_repeated] = lead
    return min_leads, max_leads


def _without(
    texts: pa.Array, packed_spans: pa.ListArray
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Remove sorted, packed spans from texts.

    Returns each text's original size, merged spans and remaining bytes.
    """
    data, offsets = byte_view(texts)
    text_indices = offsets_to_parent_indices(packed_spans.offsets.to_numpy())
    starts, ends = np.divmod(packed_spans.flatten().to_numpy(), 1 << 32)
    starts = starts + offsets[text_indices]
    ends = np.maximum.accumulate(ends + offsets[text_indices])
    is_start = np.diff(text_indices, prepend=-1) > 0
    is_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    text_indices = text_indices[is_start]

    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    remaining = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    n_removed = np.bincount(text_indices + 1, ends - starts, len(offsets)).cumsum()
    buffers = [
        None,
        pa.py_buffer((offsets - n_removed).astype(np.int32)),
        pa.py_buffer(remaining),
    ]
    spans = to_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    return (
        np.diff(offsets),
        group_into_lists(spans, text_indices, len(texts)),
        pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    )

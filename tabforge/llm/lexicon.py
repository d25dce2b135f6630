"""A minimal acyclic transducer from words to token ids (Mihov and Maurel 2000).

Each word is a path of byte-labelled arcs terminated by an end arc. Each id is emitted on the
earliest arc that determines it, so suffixes with identical outputs can be stored once. The arcs
are stored in one Arrow file that tasks memory-map, so all workers on a machine share its pages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tabforge.llm.arrays import (
    byte_view,
    concat_lists_by_group,
    offsets_to_parent_indices,
)

END = 256
N_LABELS = END + 1

# An arc's key is state * N_LABELS + label. Arcs are sorted by key, with the root state last.
_ARCS_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "ids": pa.list_(pa.int32())}
)


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the minimal word-to-ids transducer as an Arrow file. The empty word maps to no ids."""
    states: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix_ids = commonprefix([ids for _, ids in group])
            target = build_state(group, depth + 1, len(prefix_ids)) if label else -1
            arcs.append((label[0] if label else END, target, prefix_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(
        sorted((word, tuple(ids)) for word, ids in {**entries, b"": ()}.items()), 0, 0
    )
    rows = [
        (state * N_LABELS + label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARCS_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Lexicon:
    """The arcs of a compiled transducer."""

    arcs: pa.RecordBatch

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Memory-map a transducer from a local file (zero-copy)."""
        with pa.memory_map(path) as file:
            return cls(pa.ipc.open_file(file).get_batch(0))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and the token ids of each word (empty if unknown).

        Traversal is vectorized across all words.
        """
        keys = self.arcs["key"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        data, offsets = byte_view(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        path_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = np.full(len(words), keys[-1] // N_LABELS)
        while len(positions):
            query_keys = states * N_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
            exists = keys[arcs] == query_keys
            path_arcs[positions[exists]] = arcs[exists]
            is_active = exists & (labels[positions] != END)
            positions = positions[is_active] + 1
            states = targets[arcs[is_active]].astype(np.int64)
        is_known = path_arcs[offsets[1:] - 1] >= 0
        word_indices = offsets_to_parent_indices(offsets)
        in_known_word = is_known[word_indices]
        outputs = self.arcs["ids"].take(path_arcs[in_known_word])
        return is_known, concat_lists_by_group(
            outputs, word_indices[in_known_word], len(words)
        )

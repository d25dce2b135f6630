"""Test serialization of the bigram counts exchanged between tasks."""

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm import bigrams


@pytest.mark.parametrize("size", [1, 1000])
def test_pack_unpack_round_trips_small_and_large_values(size):
    cells = np.arange(size) ** 6
    counts = 2**40 // (1 + np.arange(size)) ** 4
    batch = pa.RecordBatch.from_pylist([bigrams._pack(5, cells, counts)])
    ((stripe, *unpacked),) = bigrams._unpack([batch])
    assert stripe == 5 and np.array_equal(unpacked, [cells, counts])

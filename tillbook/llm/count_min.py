"""A count-min sketch that separates keys seen at most once from possible duplicates.

The sketch (Cormode and Muthukrishnan, 2005) is sized to its input to avoid saturation, so it is
stored as a DataFrame rather than in a single process. It is split into blocks of four rows by
sixteen counters. A key increments one counter per row of a single block, so an estimate takes one
lookup. Counters are capped at two, which lets a merged block be packed into one 64-bit integer.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import is_group_start, index_in_group
from tillbook.workspace import stage

# At this load factor, the false positive rate for unique keys is about 1%.
KEYS_PER_BLOCK = 5

_ROWS, _COLUMN_BITS = 4, 4
_COLUMNS = 1 << _COLUMN_BITS
_BLOCK_COUNTERS = _ROWS * _COLUMNS
_BLOCK_SHIFT = _ROWS * _COLUMN_BITS
_SLICE_BLOCKS = 1 << 12
_SLICE_COUNTERS = _SLICE_BLOCKS * _BLOCK_COUNTERS
_KEYS_PER_FLUSH = 1 << 18


class CountMinSketch(NamedTuple):
    """A sketch of ``size`` blocks, stored sparsely in ``blocks``. ``bits`` marks counts of two."""

    blocks: DataFrame
    size: int

    def estimated_repeated(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key has all its counters at two. There are no false negatives."""
        key_hash = df[key]
        join_condition = (
            F.shiftrightunsigned(key_hash, _BLOCK_SHIFT) % self.size
            == self.blocks["block"]
        )
        for row in range(_ROWS):
            column = F.shiftrightunsigned(key_hash, row * _COLUMN_BITS).bitwiseAND(
                _COLUMNS - 1
            )
            join_condition &= (
                F.getbit(self.blocks["bits"], column.cast("int") + row * _COLUMNS) == 1
            )
        return df.join(self.blocks, join_condition, "left_semi")


def build_sketch(
    df: DataFrame, key: str, keys_per_block: float = KEYS_PER_BLOCK
) -> CountMinSketch:
    """Build a sketch of a column of 64-bit hashes by merging per-partition sketches by slice."""
    n_blocks = max(1, math.ceil(df.count() / keys_per_block))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(batch[key].to_numpy().view(np.uint64))
            if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                yield _build_sparse_sketch(np.concatenate(buffer), n_blocks)
                buffer = []
        if buffer:
            yield _build_sparse_sketch(np.concatenate(buffer), n_blocks)

    partial_sketches = df.select(key).mapInArrow(
        sketch_partition, "slice long, counters array<int>"
    )
    merged = partial_sketches.groupBy("slice").applyInArrow(
        _merge_slice, "block long, bits long"
    )
    return CountMinSketch(stage(merged), n_blocks)


def _build_sparse_sketch(keys: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Build a partial sketch as a list of counter indices per slice, each repeated by its count."""
    block_offsets = (keys >> _BLOCK_SHIFT) % n_blocks * _BLOCK_COUNTERS
    columns = [(keys >> row * _COLUMN_BITS) % _COLUMNS for row in range(_ROWS)]
    indices = np.concatenate(
        [block_offsets + row * _COLUMNS + columns[row] for row in range(_ROWS)]
    )
    indices = np.sort(indices).view(np.int64)
    capped_indices = indices[index_in_group(is_group_start(indices)) < 2]
    slices, counters = np.divmod(capped_indices, _SLICE_COUNTERS)
    slice_starts = np.flatnonzero(is_group_start(slices))
    offsets = np.append(slice_starts, len(slices)).astype(np.int32)
    counter_lists = pa.ListArray.from_arrays(offsets, counters.astype(np.int32))
    return pa.record_batch({"slice": slices[slice_starts], "counters": counter_lists})


def _merge_slice(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SLICE_COUNTERS, np.int64)
    for batch in sketches:
        counts += np.bincount(
            batch["counters"].flatten().to_numpy(), minlength=_SLICE_COUNTERS
        )
    bits = np.packbits(counts >= 2, bitorder="little").view("<i8")
    blocks = np.flatnonzero(bits)
    yield pa.record_batch(
        {"block": key[0].as_py() * _SLICE_BLOCKS + blocks, "bits": bits[blocks]}
    )

"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert strings to an array of UTF-8 ``bytes`` objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any key changes."""
    start_mask = np.ones(len(keys[0]), bool)
    start_mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return start_mask


def index_in_group(start_mask: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its group, given a mask of group starts."""
    row_indices = np.arange(len(start_mask))
    return row_indices - np.maximum.accumulate(np.where(start_mask, row_indices, 0))


def is_in_multi_row_group(start_mask: np.ndarray) -> np.ndarray:
    """Return whether each row's group has multiple rows, given a mask of group starts."""
    return ~(start_mask & np.roll(start_mask, -1))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by numeric keys to group boundaries. Group sizes must be bounded."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_start = np.flatnonzero(
            is_group_start(*(buffer[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield buffer.slice(0, last_start)
            buffer = buffer.slice(last_start)
    if buffer is not None:
        yield buffer

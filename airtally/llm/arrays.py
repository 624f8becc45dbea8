"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between which each value lies."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of items of these sizes, the item's number and the element's place in it."""
    items = np.repeat(np.arange(len(sizes)), sizes)
    return items, np.arange(len(items)) - sizes_to_offsets(sizes)[items]


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive runs within a budget. A larger item is a run of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, in order. Ranges that touch at one of the ``borders`` stay apart."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gap = starts[1:] - reach[:-1]
    apart = (gap > 0) | ((gap == 0) & np.isin(starts[1:], borders))
    return starts[np.r_[True, apart]], reach[np.r_[apart, True]]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

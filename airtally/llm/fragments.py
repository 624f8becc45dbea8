"""Split texts into short overlapping fragments so that identical windows fall in fragments with the same anchor.

A window's anchor is its minimizer: the minimum hash among its substrings of a fixed, shorter length
(Roberts et al., 2004). It depends only on the window's bytes. A fragment is a run of consecutive
windows that have the same anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from airtally.llm.arrays import to_binary_array, expand_indices, sizes_to_offsets, mix64

# Longer anchors give fewer chance matches but produce more fragments.
ANCHOR_FRACTION = 0.48
# Number of windows hashed per batch, sized to fit the CPU cache.
_STRIDE = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fragments:
    """Byte ranges of a buffer, each with the anchor shared by all its windows."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> "Fragments":
        return Fragments(
            self.starts[indexer], self.sizes[indexer], self.anchors[indexer]
        )

    def contents(self, data: np.ndarray) -> pa.Array:
        """Return the bytes of each fragment."""
        width = int(self.sizes.max(initial=1))
        padded = sliding_window_view(np.pad(data, (0, width)), width)[self.starts]
        return to_binary_array(
            padded[np.arange(width) < self.sizes[:, None]], sizes_to_offsets(self.sizes)
        )

    def single_windows(self, data: np.ndarray, window: int) -> "Fragments":
        """Return one fragment per window, using the hash of the full window as its anchor."""
        fragment_indices, positions = expand_indices(self.sizes - window + 1)
        starts = self.starts[fragment_indices] + positions
        return Fragments(
            starts,
            np.full(len(starts), window),
            mix64(_hash_substrings(_as_uint64_words(data), starts, window)),
        )


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments that cover each window exactly once.

    Fragments never cross text boundaries.
    """
    anchor_size = max(round(window * ANCHOR_FRACTION), 1)
    n_candidates = window - anchor_size + 1
    words = _as_uint64_words(data)
    n_windows = max(len(data) - window + 1, 0)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[ends] = is_start[::_STRIDE] = True

    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, _STRIDE):
        stop = min(start + _STRIDE, n_windows)
        minimizers = _sliding_minima(
            _hash_substrings(words, slice(start, stop + n_candidates - 1), anchor_size),
            n_candidates,
        )
        is_start[start + 1 : stop] |= minimizers[1:] != minimizers[:-1]
        anchors.append(minimizers[is_start[start:stop]])

    starts = np.flatnonzero(is_start[:n_windows])
    in_bounds = starts < np.repeat(ends, np.diff(np.searchsorted(starts, offsets)))
    run_lengths = np.diff(starts, append=n_windows) * in_bounds
    # Split long runs. Only periodic text keeps the same anchor after that substring slides out of the window.
    runs, chunks = expand_indices(-(-run_lengths // n_candidates))
    sizes = (
        np.minimum(run_lengths[runs] - chunks * n_candidates, n_candidates) + window - 1
    )
    return Fragments(
        starts[runs] + chunks * n_candidates,
        sizes,
        mix64(np.concatenate(anchors))[runs],
    )


def _as_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def _hash_substrings(
    words: np.ndarray, starts: slice | np.ndarray, size: int
) -> np.ndarray:
    hashes = np.uint64(size)
    for offset in range(0, size, 8):
        word = words[offset:][starts]
        hashes = hashes ^ (
            word if size - offset >= 8 else word << 8 * (8 - size + offset)
        )
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values

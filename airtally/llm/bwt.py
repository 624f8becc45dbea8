"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many short strings.

This is the column-wise external-memory construction of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP
construction for next-generation sequencing datasets", 2012). Each step inserts one more suffix of every
string at its sorted position, reading the previous step's file sequentially and writing the next one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from airtally.llm.arrays import sizes_to_offsets

# LCP values are stored in one byte.
MAX_STRING_BYTES = 254
PAGE_ROWS = 1 << 16
# Files hold one row per suffix, in sorted order: the preceding byte (its BWT symbol) and its LCP
# with the previous row's suffix.
_ROW = np.dtype([("symbol", np.uint8), ("common", np.uint8)])


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP array of a string collection. Each string has a unique end marker that sorts before every byte."""

    symbols: np.ndarray
    common_prefixes: np.ndarray
    whole_string_rows: np.ndarray
    lengths: np.ndarray

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string ID and start offset of each row's suffix, recovered by following the LF mapping."""
        symbols = self.symbols.astype(np.int16)
        symbols[self.whole_string_rows] = -1
        lf_mapping = np.empty(len(symbols), np.int32)
        lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
            len(symbols), dtype=np.int32
        )

        string_by_row = np.empty(len(symbols), np.int32)
        start_by_row = np.empty(len(symbols), np.int16)
        string_ids = _argsort_by_length_desc(self.lengths)
        rows = np.arange(len(string_ids))
        starts = self.lengths[string_ids]
        while n_active := np.count_nonzero(starts >= 0):
            rows, starts = rows[:n_active], starts[:n_active]
            string_by_row[rows], start_by_row[rows] = string_ids[:n_active], starts
            rows, starts = lf_mapping[rows], starts - 1
        return string_by_row, start_by_row


def build_index(
    data: np.ndarray, offsets: np.ndarray, scratch: str, page_rows: int = PAGE_ROWS
) -> CollectionIndex:
    """Index the non-empty strings delimited by ``offsets``, using temporary files under the ``scratch`` URI."""
    lengths = np.diff(offsets)
    if lengths.max() > MAX_STRING_BYTES:
        raise ValueError(f"Strings may have {MAX_STRING_BYTES} bytes at most.")
    by_length = _argsort_by_length_desc(lengths)
    empty = np.empty(0, np.int64)
    step = _InsertionStep(
        rows=empty, strings=empty, changed_rows=empty, changed_prefixes=empty
    )
    symbol_counts = np.zeros(256, np.int64)
    n_active = 0

    with _temporary_folder(scratch) as (fs, temp_dir):
        fs.open_output_stream(f"{temp_dir}/{lengths.max() + 1}").close()
        for column in range(lengths.max(), -1, -1):
            # Insert a string's empty suffix when the column equals its length, so all strings finish together.
            new_rows = np.arange(n_active, np.count_nonzero(lengths >= column))
            rows, string_ids = (
                np.r_[new_rows, step.rows],
                np.r_[by_length[new_rows], step.strings],
            )
            symbols = (
                data[offsets[string_ids] + column - 1]
                if column
                else np.zeros(len(rows), np.uint8)
            )
            symbol_counts += np.bincount(symbols, minlength=256)
            n_active += len(new_rows)

            scanner = _PageScanner(
                np.count_nonzero(lengths >= column - 1)
                + sizes_to_offsets(symbol_counts)[:-1]
            )
            input_path, output_path = f"{temp_dir}/{column + 1}", f"{temp_dir}/{column}"
            with fs.open_input_stream(input_path) as source, fs.open_output_stream(
                output_path
            ) as target:
                for page, is_new in _merge_pages(
                    source, symbol_counts.sum(), rows, symbols, step, page_rows
                ):
                    target.write(page.view(np.uint8))
                    scanner.read(page, is_new)
            fs.delete_file(input_path)
            step = scanner.next_step(string_ids[np.argsort(symbols, kind="stable")])
        with fs.open_input_stream(f"{temp_dir}/0") as source:
            final = np.frombuffer(source.read(), _ROW)
    return CollectionIndex(final["symbol"], final["common"], rows, lengths)


@dataclass(frozen=True)
class _InsertionStep:
    """The insertion row of each string's next suffix and the resulting LCP updates, in ascending row order."""

    rows: np.ndarray
    strings: np.ndarray
    changed_rows: np.ndarray
    changed_prefixes: np.ndarray


class _PageScanner:
    """Computes the next insertion step in a streaming pass over a file's pages.

    A suffix prefixed with its BWT symbol maps to the next free row in that symbol's bucket. Its LCP
    with the previous suffix in the bucket is one plus the minimum LCP since the symbol's last
    occurrence.
    """

    def __init__(self, bucket_starts: np.ndarray):
        self._free_row = bucket_starts
        self._least_since_seen = np.full(256, -1, np.int16)
        self._found = []

    def read(self, page: np.ndarray, is_new: np.ndarray) -> None:
        symbols = page["symbol"].copy()
        lcp = np.append(page["common"], np.uint8([255, 255]))
        order = np.argsort(symbols, kind="stable")
        bounds = np.r_[
            np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order),
            len(page),
        ]
        present = np.flatnonzero(np.diff(bounds))
        first = bounds[present]
        last = bounds[present + 1] - 1

        is_new = is_new[order]
        is_changed = is_new.copy()
        is_changed[1:] |= is_new[:-1]
        is_changed[first] = True
        changed = np.flatnonzero(is_changed)
        bucket_heads = np.searchsorted(changed, first)
        range_starts = order[changed - 1] + 1
        positions = order[changed]
        range_starts[bucket_heads] = 0
        min_lcp = _range_minima(lcp, range_starts, positions + 1).astype(np.int16)
        min_lcp[bucket_heads] = np.minimum(
            min_lcp[bucket_heads], self._least_since_seen[present]
        )
        rows = (self._free_row - bounds[:-1])[symbols[positions]] + changed
        self._found.append((symbols[positions], rows, min_lcp + 1, is_new[changed]))

        self._free_row = self._free_row + np.diff(bounds)
        self._least_since_seen = np.minimum(self._least_since_seen, lcp.min())
        self._least_since_seen[present] = _range_minima(
            lcp, order[last] + 1, np.full(len(last), len(page) + 1)
        )

    def next_step(self, string_ids: np.ndarray) -> _InsertionStep:
        symbols, *updates = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        rows, lcp, is_new = (values[order] for values in updates)
        return _InsertionStep(rows[is_new], string_ids, rows, lcp)


def _merge_pages(
    source: pa.NativeFile,
    n_rows: int,
    rows: np.ndarray,
    symbols: np.ndarray,
    step: _InsertionStep,
    page_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the next file's ``n_rows`` rows in pages, each with a mask of the newly inserted rows."""
    for start in range(0, n_rows, page_rows):
        page = np.empty(min(page_rows, n_rows - start), _ROW)
        inserted = slice(*np.searchsorted(rows, [start, start + len(page)]))
        changed = slice(*np.searchsorted(step.changed_rows, [start, start + len(page)]))
        positions = rows[inserted] - start
        is_new = np.zeros(len(page), bool)
        is_new[positions] = True
        page.view(np.uint16)[~is_new] = np.frombuffer(
            source.read((len(page) - len(positions)) * 2), np.uint16
        )
        page["symbol"][positions], page["common"][positions] = symbols[inserted], 0
        page["common"][step.changed_rows[changed] - start] = step.changed_prefixes[
            changed
        ]
        yield page, is_new


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Pass the ranges in reverse order, otherwise reduceat also reduces the gaps between them.
    return np.minimum.reduceat(
        values, np.column_stack((starts[::-1], ends[::-1])).ravel()
    )[-2::-2]


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


@contextmanager
def _temporary_folder(parent: str) -> Iterator[tuple[FileSystem, str]]:
    fs, path = FileSystem.from_uri(parent)
    temp_dir = f"{path}/{uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield fs, temp_dir
    finally:
        fs.delete_dir(temp_dir)

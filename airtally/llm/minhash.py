"""Extract word shingles from texts and compute their MinHash sketches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airtally.llm.arrays import to_binary_array, mix64
from airtally.llm.hamming import SYMBOL

# Number of shingle hashes permuted per chunk.
_STRIDE = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the set of shingles of ``shingle_size`` consecutive words, with A-Z lower-cased.

    A shorter text produces a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_size, len(words))))))


def compute_sketches(
    texts: DataFrame, shingle_size: int, n_permutations: int
) -> DataFrame:
    """Compute a MinHash sketch for each ``id`` and binary ``text``.

    ``n_shingles`` is the size of the shingle set and ``digest`` is its 128-bit hash. ``minhashes`` holds a
    64-bit hash of the minimum shingle under each permutation, and ``signature`` keeps 16 bits of each hash.
    """
    seeds = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * _MULTIPLIER)
    factors = seeds.astype(np.uint32)[:, None] | 1

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts = []
            digests = []
            min_shingles = np.zeros((len(batch), n_permutations), np.uint64)
            for row, text in enumerate(batch["text"]):
                hashes = _hash_shingles(text.as_py(), shingle_size)
                shingle_counts.append(len(hashes))
                digests.append(xxh3_128_digest(hashes.tobytes()))
                if len(hashes):
                    min_shingles[row] = _compute_minhashes(hashes, factors)
            minhashes = mix64(min_shingles ^ seeds).ravel()
            offsets = np.arange(len(batch) + 1) * n_permutations
            signatures = to_binary_array(
                minhashes.astype(SYMBOL).view(np.uint8), offsets * SYMBOL.itemsize
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": pa.array(shingle_counts, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "minhashes": pa.ListArray.from_arrays(
                        offsets, minhashes.view(np.int64)
                    ),
                    "signature": signatures.cast(pa.binary()),
                }
            )

    schema = "id long, n_shingles long, digest binary, minhashes array<long>, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    words, shingle_size = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    ), min(shingle_size, len(words))
    hashes = words[: len(words) - shingle_size + 1]
    for start in range(1, shingle_size):
        hashes = hashes * _MULTIPLIER + words[start : start + len(hashes)]
    hashes = np.sort(mix64(hashes))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _compute_minhashes(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the hash that minimises each permutation (multiplication by an odd factor modulo 2**32)."""
    min_shingles = hashes[:0]
    for start in range(0, len(hashes), _STRIDE):
        candidates = np.append(min_shingles, hashes[start : start + _STRIDE])
        min_shingles = candidates[
            (factors * candidates.astype(np.uint32)).argmin(axis=1)
        ]
    return min_shingles

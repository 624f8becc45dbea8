"""Exact Hamming distance self-join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two signatures within distance r are split into m chunks, some chunk has at most r // m mismatches, by
the pigeonhole principle. One key is generated for each way of masking that many positions in a chunk, so
the two signatures are guaranteed to share a key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)

from airtally.llm.arrays import flatten_binary_array
from airtally.llm.linking import find_spanning_links
from airtally.workspace import Store

SYMBOL = np.dtype("<u2")
SLICE_SIGNATURES = 1024


@dataclass(frozen=True)
class HammingIndex:
    """Matches signatures of ``chunks * chunk_symbols`` 16-bit symbols that differ in at most ``radius`` symbols."""

    chunks: int = 24
    chunk_symbols: int = 5
    radius: int = 47
    slice_signatures: int = SLICE_SIGNATURES

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    def links(self, signatures: DataFrame, store: Store) -> DataFrame:
        """Return a subset of the matching pairs that preserves their connected components.

        ``signatures`` must be a materialized table of ``id``, ``priority`` and ``signature``.
        """
        members = self.keyed(signatures).select(
            "group", "id", "priority", lit(1).alias("weight")
        )
        payloads = signatures.select("id", col("signature").alias("payload"))
        return find_spanning_links(
            members, payloads, self.among, self.slice_signatures, store
        )

    def keyed(self, signatures: DataFrame) -> DataFrame:
        """Explode each row into one row per blocking key, with the key in ``group``."""
        symbol_bytes = SYMBOL.itemsize
        chunk_bytes = self.chunk_symbols * SYMBOL.itemsize
        chunks = signatures.withColumn(
            "number", explode(sequence(lit(0), lit(self.chunks - 1)))
        )
        chunks = chunks.withColumn(
            "chunk",
            substring("signature", col("number") * chunk_bytes + 1, chunk_bytes),
        )
        subsets = combinations(
            range(self.chunk_symbols),
            max(self.chunk_symbols - self.radius // self.chunks, 0),
        )
        keys = [
            xxhash64(
                "number",
                lit(subset_id),
                *(
                    substring("chunk", i * symbol_bytes + 1, symbol_bytes)
                    for i in positions
                )
            )
            for subset_id, positions in enumerate(subsets)
        ]
        return chunks.select(*signatures.columns, explode(array(*keys)).alias("group"))

    def among(self, signatures: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters candidate indices to those within ``radius`` of the signature at an index."""
        matrix = (
            flatten_binary_array(signatures)[0].view(SYMBOL).reshape(-1, self.symbols)
        )
        return lambda i, candidates: candidates[
            (matrix[candidates] != matrix[i]).sum(axis=1, dtype=np.uint16)
            <= self.radius
        ]

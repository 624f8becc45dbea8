"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text is sketched once, and documents with identical shingle sets collapse to one canonical id.
2. A multi-index Hamming join connects similar signatures into candidate groups.
3. Within each candidate group, signature matches are verified on the full shingle sets. The connected
   components of the verified links are the final groups.

Only the texts needed in step 3 are shuffled, and no step enumerates all pairs in a group.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    struct,
    when,
)

from airtally.llm.arrays import sizes_to_offsets
from airtally.llm.hamming import HammingIndex
from airtally.llm.inputs import use_small_batches, to_utf8_bytes
from airtally.llm.linking import find_spanning_links
from airtally.llm.minhash import extract_shingles, compute_sketches
from airtally.operators.components import connected_components
from airtally.operators.skew import size_aware_join
from airtally.workspace import Store, intermediate_tables, materialize

# Probability that a pair exactly at the similarity threshold has signatures outside the Hamming radius.
# It drops sharply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6
SLICE_BYTES = 1 << 20
_MEMBER_OVERHEAD_BYTES = 512


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if their Jaccard similarity is at least ``min_percent`` percent. Each connected
    component is labelled with its smallest id, which is the document kept. Null texts and texts without
    words have no shingles and are never linked. Neither are rows with a null id, whose component is null.
    Duplicate input rows are preserved.
    ``slice_bytes`` limits how much text a task compares at once and doesn't affect the result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    use_small_batches(docs.sparkSession)
    index = build_index_for_similarity(min_percent)
    texts = docs.select(
        col(doc_id).cast("long").alias("id"), to_utf8_bytes(text).alias("text")
    )
    with intermediate_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(
            compute_sketches(texts, shingle_words, index.symbols), "sketches"
        )
        sketches = _with_canonical_ids(sketches, store)
        signatures = store(
            _filter_candidate_signatures(
                sketches.filter("n_shingles > 0 AND id = original"), index
            ),
            "signatures",
        )
        candidate_components = connected_components(index.links(signatures, store))
        candidate_groups = candidate_components.selectExpr(
            "node AS id", "component AS group"
        )

        members = store(candidate_groups.join(signatures, "id"), "members")
        members = store(size_aware_join(texts, members, ["id"]).distinct(), "texts")
        weight = least(length("text") + _MEMBER_OVERHEAD_BYTES, lit(slice_bytes))
        links = find_spanning_links(
            members.select("group", "id", "priority", weight.alias("weight")),
            members.select("id", struct("signature", "text").alias("payload")),
            partial(
                _build_similarity_predicate,
                index=index,
                shingle_words=shingle_words,
                min_percent=min_percent,
            ),
            slice_bytes,
            store,
        )
        labelled = size_aware_join(
            sketches,
            _label_components_by_min_id(connected_components(links), store),
            ["original"],
            "left",
        )
        groups = labelled.selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(smallest, original) AS component_id"
        )
        return materialize(
            groups.withColumn("kept", expr("doc_id <=> component_id")), "groups"
        )


def build_index_for_similarity(min_percent: int) -> HammingIndex:
    """Build the smallest-radius index whose miss rate at ``min_percent`` is below ``MAX_FALSE_NEGATIVE_RATE``."""
    n_symbols = HammingIndex().symbols
    p_mismatch = 1 - min_percent / 100
    pmf = [
        comb(n_symbols, n) * p_mismatch**n * (1 - p_mismatch) ** (n_symbols - n)
        for n in range(n_symbols + 1)
    ]
    return HammingIndex(
        radius=next(
            n
            for n in range(n_symbols + 1)
            if sum(pmf[n + 1 :]) < MAX_FALSE_NEGATIVE_RATE
        )
    )


def _with_canonical_ids(sketches: DataFrame, store: Store) -> DataFrame:
    """Add ``original``, the smallest id among documents with the same shingle set."""
    digest_counts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("id").alias("n"))
    )
    joined = size_aware_join(
        sketches,
        store(digest_counts.filter("n > 1").drop("n"), "copied"),
        ["digest"],
        "left",
    )
    return joined.withColumn("original", when(isnotnull("id"), coalesce("first", "id")))


def _filter_candidate_signatures(sketches: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the signatures that could match another, with their count of shared minhashes as ``priority``.

    A minhash unique to one document is a mismatch against every other document. This exact bound keeps
    documents that share only a common passage out of that passage's hot buckets.
    """
    by_minhash = sketches.select("id", explode("minhashes").alias("minhash")).groupBy(
        "minhash"
    )
    unique_counts = (
        by_minhash.agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("id")
        .count()
    )
    with_counts = (
        sketches.select("id", "signature")
        .join(unique_counts, "id", "left")
        .fillna(0, "count")
    )
    priority = (index.symbols - col("count")).alias("priority")
    return (
        with_counts.filter(col("count") <= index.radius)
        .select("id", "signature", priority)
        .distinct()
    )


def _label_components_by_min_id(components: DataFrame, store: Store) -> DataFrame:
    min_ids = store(
        components.groupBy("component").agg(F.min("node").alias("smallest")), "names"
    )
    return store(
        size_aware_join(components, min_ids, ["component"]).selectExpr(
            "node AS original", "smallest"
        ),
        "named",
    )


def _build_similarity_predicate(
    payloads: pa.Array, index: HammingIndex, shingle_words: int, min_percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that filters candidates by Hamming distance, then by exact Jaccard similarity."""
    filter_by_signature = index.among(payloads.field("signature"))
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = [
        np.fromiter(
            map(shingle_ids.__getitem__, extract_shingles(text.as_py(), shingle_words)),
            np.int64,
        )
        for text in payloads.field("text")
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_query = np.zeros(len(shingle_ids), bool)

    def filter_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_signature(query, candidates[sizes[candidates] > 0])
        if not len(candidates):
            return candidates
        in_query[shingle_sets[query]] = True
        is_shared = in_query[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_query[shingle_sets[query]] = False
        n_shared = np.add.reduceat(is_shared, sizes_to_offsets(sizes[candidates])[:-1])
        return candidates[
            100 * n_shared
            >= min_percent * (sizes[query] + sizes[candidates] - n_shared)
        ]

    return filter_similar

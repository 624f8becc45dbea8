"""Exact maximum inner product search, with one M-tree per shard of the vectors."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from airtally.llm.arrays import expand_indices
from airtally.llm.mtree import MTree
from airtally.operators.skew import top_n_per_key

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 16384


def quantize(vector_col: str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null, infinite or NaN."""
    components = col(vector_col).cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` integer vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each task searches one shard for one block of queries. Both are bounded in size and hash-partitioned by
    id, so duplicate vectors are spread evenly. A task emits at most ``k`` rows per query and shard.

    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    Duplicate candidates are ranked separately; queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    bucket_counts = {
        "block": ceil(queries.count() / query_block_rows) or 1,
        "shard": ceil(candidates.count() / shard_rows) or 1,
    }

    def bucket_and_replicate(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("id"), lit(bucket_counts[bucket_col])).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        ).groupBy(*bucket_counts)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
            )
        vectors = _to_matrix(
            pa.chunked_array(
                [*block["vector"].chunks, *shard["vector"].chunks]
            ).combine_chunks()
        )
        query_ids = block["id"].to_numpy()
        tree = MTree(shard["id"].to_numpy(), vectors[len(block) :])
        query_indices, ids, scores = tree.search(query_ids, vectors[: len(block)], k)
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": ids, "score": scores}
        )

    cogrouped = bucket_and_replicate(queries, "block", "shard").cogroup(
        bucket_and_replicate(candidates, "shard", "block")
    )
    matches = cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return df.filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[expand_indices(sizes)] = vectors.flatten().to_numpy()
    return matrix

"""Check the M-tree and sharded top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.mtree import MTree
from airtally.llm.statements import NEAREST_VECTORS_SQL
from airtally.llm.top_k import quantize, top_inner_products
from tests.builders import table
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        costs = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(costs[:k], 1)
        )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(1, 6),
    st.sampled_from([1, 3, 1000, 10**9]),
)
def test_mtree_finds_top_k_and_breaks_ties_by_lowest_id(seed, size, dimensions, spread):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size)
    vectors = rng.integers(-spread, spread, (size, dimensions))
    query_indices, match_ids, scores = MTree(ids, vectors, page_entries=4).search(
        ids[:9], vectors[:9], 5
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert list(zip(ids[query_indices], match_ids, scores)) == [
        (q, n, score) for q, _, n, score in brute_force_top_k(rows[:9], rows, 5)
    ]


def test_covering_radii_bound_subtrees_and_prune_most_distance_computations():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 16))[
        rng.integers(0, 40, 6000)
    ] + rng.integers(-20, 20, (6000, 16))
    tree = MTree(np.arange(6000), vectors, page_entries=64)

    def validate_and_collect_rows(page):
        assert len(page.rows) <= 64
        rows = []
        for pivot, radius, child in zip(
            page.rows, page.radii, map(tree.pages.__getitem__, page.children)
        ):
            subtree_rows = validate_and_collect_rows(child)
            distances = np.linalg.norm(tree.points - tree.points[pivot], axis=1)
            assert distances[subtree_rows].max() <= radius and distances[
                child.rows
            ] == pytest.approx(child.parent_distances)
            rows += subtree_rows
        return rows or page.rows.tolist()

    assert sorted(validate_and_collect_rows(tree.pages[0])) == list(range(6000))
    tree.search(np.arange(100), vectors[:100], 5)
    assert tree.distances_computed < 0.1 * 100 * 6000


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (900, 8)).tolist()
    rows = [(n, [9] * 8 if n % 3 == 0 else vector) for n, vector in enumerate(vectors)]
    candidates_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "id", "shard", "block", "rank", "score"
    )
    result_df = top_inner_products(
        candidates_df.filter("vec_id % 20 = 0"),
        candidates_df,
        5,
        shard_rows=300,
        query_block_rows=10,
    )
    assert_rows(result_df, brute_force_top_k(rows[::20], rows, 5))


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [-float("inf"), 1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [0.0, 1.0, 5.0]),
        (8, [3e38, 0.0]),
    ]
    vectors_df = table(spark, "vec_id bigint, embedding array<float>", rows).withColumn(
        "vector", quantize("embedding")
    )
    expected = [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 6, 32768),
        (0, 3, 6, 32768),
        (0, 4, 5, 0),
        (0, 5, 7, -256),
    ]
    assert_rows(
        top_inner_products(vectors_df.filter("vec_id < 5"), vectors_df, 9), expected
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_nearest_vectors_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample.folder),
        NEAREST_VECTORS_SQL,
        sample.folder,
    )

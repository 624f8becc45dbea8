"""Link group members into the same connected components as an all-pairs comparison, without materialising the pairs.

Each member is first compared with its group's leader. Matching members (followers) are connected through
the leader and need no comparison with each other, so large sets of duplicates take linear time. Only
unmatched members are compared with the rest. Groups with the same leader are merged, so members that
share many such groups are compared once. All comparisons run in bounded-size tiles, each of which
yields a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from airtally.operators.skew import size_aware_join
from airtally.workspace import Store

_TILE_KEY = ("leader", "low", "high")
_LINK_SCHEMA = "a long, b long"

# Builds a symmetric link predicate from a tile's payloads. The returned function takes one member's
# index and an array of candidate indices, and returns the candidates linked to that member.
LinkPredicateFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    test: LinkPredicateFactory,
    slice_weight: int,
    store: Store,
) -> DataFrame:
    """Return links ``a``, ``b`` that form the same connected components as all linked pairs within the groups.

    ``members`` has ``group``, ``id``, ``priority`` (for leader selection) and ``weight``; ``payloads`` has ``id``
    and ``payload``. Both should be cheap to read. Each tile holds two slices weighing about ``slice_weight`` each.
    """
    leader_expr = max_by(
        "id",
        shiftleft(col("priority").cast("long"), 40) + shiftright(xxhash64("id"), 24),
    )
    leaders_df = (
        members.groupBy("group")
        .agg(count("*").alias("size"), leader_expr.alias("leader"))
        .filter("size > 1")
    )
    candidates_df = size_aware_join(
        members, store(leaders_df, "heads"), ["group"]
    ).filter("id <> leader")
    candidates_df = store(
        candidates_df.select("leader", "id", "weight").distinct(), "led"
    )

    def build_forests(assignments: DataFrame) -> DataFrame:
        tiles_df = size_aware_join(
            payloads, store(assignments, "places"), ["id"]
        ).repartition(*_TILE_KEY)
        return tiles_df.sortWithinPartitions(*_TILE_KEY, "slice", "id").mapInArrow(
            partial(_link_tiles, test=test), _LINK_SCHEMA
        )

    leader_links_df = store(
        build_forests(_assign_leader_tiles(candidates_df, slice_weight, store)), "stars"
    )
    followers_df = leader_links_df.selectExpr(
        "a AS leader", "b AS id", "true AS follows"
    )
    flagged_df = size_aware_join(
        candidates_df, followers_df, ["leader", "id"], "left"
    ).fillna(False, "follows")
    return leader_links_df.union(
        build_forests(_assign_unmatched_tiles(flagged_df, slice_weight, store))
    )


def _assign_leader_tiles(
    members: DataFrame, slice_weight: int, store: Store
) -> DataFrame:
    """Assign members to tiles that pair each slice of a group with its leader."""
    slice_counts_df = store(
        members.groupBy("leader").agg(
            _count_slices(lit(True), slice_weight).alias("slices")
        ),
        "layouts",
    )
    sliced_df = size_aware_join(members, slice_counts_df, ["leader"]).withColumn(
        "high", expr("pmod(xxhash64(id), slices)")
    )
    leaders_df = slice_counts_df.withColumn(
        "high", explode(expr("sequence(0, slices - 1)"))
    )
    return (
        sliced_df.selectExpr("leader", "high", "high AS slice", "id")
        .union(leaders_df.selectExpr("leader", "high", "-1 AS slice", "leader AS id"))
        .selectExpr("*", "-1L AS low", "false AS follows")
    )


def _assign_unmatched_tiles(
    members: DataFrame, slice_weight: int, store: Store
) -> DataFrame:
    """Assign members to tiles that pair each slice of unmatched members with itself and all later slices.

    Follower slices are numbered last.
    """
    slice_counts_df = members.groupBy("leader").agg(
        _count_slices(~col("follows"), slice_weight).alias("strays"),
        _count_slices(col("follows"), slice_weight).alias("followers"),
        count("*").alias("size"),
    )
    sliced_df = size_aware_join(
        members,
        store(slice_counts_df.filter("strays > 0 AND size > 1"), "layouts"),
        ["leader"],
    ).withColumn(
        "slice",
        expr(
            "IF(follows, strays + pmod(xxhash64(id), followers), pmod(xxhash64(id), strays))"
        ),
    )
    paired_df = sliced_df.withColumn(
        "partner", explode(expr("sequence(0, strays + IF(follows, 0, followers) - 1)"))
    )
    return paired_df.selectExpr(
        "leader",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
        "slice",
        "id",
        "follows",
    )


def _count_slices(condition: Column, slice_weight: int) -> Column:
    return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / slice_weight)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], test: LinkPredicateFactory
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        yield _to_record_batch(
            {
                link
                for start, stop in pairwise(starts)
                for link in _build_spanning_forest(rows[start:stop], test)
            }
        )
        pending = [rows[starts[-1] :]]
    for tile in pending:
        yield _to_record_batch(set(_build_spanning_forest(tile, test)))


def _build_spanning_forest(
    tile: pa.RecordBatch, test: LinkPredicateFactory
) -> Iterator[tuple[int, int]]:
    """Yield links between the tile's low and high slices, skipping pairs that are already connected."""
    ids = tile["id"].to_pylist()
    slices = tile["slice"].to_numpy()
    is_high = slices == tile["high"][0].as_py()
    components = np.where(
        tile["follows"].to_numpy(zero_copy_only=False), -1, np.arange(len(ids))
    )
    find_matches = None
    for member in np.flatnonzero(slices == tile["low"][0].as_py()):
        is_high[member] = False
        candidates = np.flatnonzero(is_high & (components != components[member]))
        if len(candidates):
            find_matches = find_matches or test(tile["payload"])
            matches = find_matches(member, candidates)
            if len(matches):
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                components[np.isin(components, matched_components)] = components[member]
                yield from (
                    (ids[member], ids[match]) for match in matches[first_indices]
                )


def _to_record_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(list(links), np.int64).reshape(-1, 2)
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

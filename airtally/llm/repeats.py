"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A corpus-wide suffix array doesn't fit on one machine, so suffixes are partitioned by content:

1. Documents are shuffled once into blocks of a few megabytes and split into anchored fragments.
2. Anchors are counted across blocks using four-byte tags. A fragment with a unique anchor has no duplicates.
3. The remaining fragments are shuffled by anchor. Tasks batch them into collections of bounded size, build
   each collection's Burrows-Wheeler transform and longest common prefix (LCP) array column by column,
   and find the windows that also occur in an earlier document.
4. The duplicate ranges are shuffled back to their blocks and removed.

Anchors only determine partitioning; removal is decided by comparing bytes. Of identical documents or fragments,
only the earliest is searched, and a hot anchor that exceeds one collection is split by window.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from airtally.files import qualify_path
from airtally.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    merge_ranges,
    sizes_to_offsets,
    mix64,
)
from airtally.llm.bwt import build_index
from airtally.llm.fragments import Fragments, split_into_fragments
from airtally.llm.inputs import to_utf8_bytes
from airtally.operators.skew import size_aware_join
from airtally.workspace import intermediate_tables, materialize, get_shared_folder

BLOCK_BYTES = 4 << 20
COLLECTION_FRAGMENTS = 1 << 14
MAX_WINDOW_BYTES = 180

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64
_UNIQUE, _RECURRING, _CROWDED = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max
_FRAGMENTS_SCHEMA = "anchor long, content binary, doc_id long, block long, size long, starts array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] = (),
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    collection_fragments: int = COLLECTION_FRAGMENTS,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte
    ranges, the remaining bytes as ``kept``, and any ``carry`` columns passed through in a ``carried`` struct.
    A span may start or end inside a multi-byte character; set ``whole_characters`` to keep partially
    covered characters. Duplicates within a document, or between rows with the same id, are not removed.
    Null text is treated as empty, and null ids sort last.
    ``block_bytes`` and ``collection_fragments`` limit memory per task and don't affect the result.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW_BYTES} bytes.")
    spark = docs.sparkSession
    passthrough_cols = [struct(*carry).alias("carried")] if carry else []
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"),
        to_utf8_bytes(text).alias("text"),
        *passthrough_cols,
    )
    total_bytes, duplicate_docs = _profile_corpus(texts, window)
    n_blocks = ceil(total_bytes / block_bytes) or 1
    with_markers = texts.unionByName(duplicate_docs, allowMissingColumns=True)
    # All three passes read every column of this DataFrame so that they reuse the same shuffle.
    blocks = with_markers.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks))
    ).repartition("block")

    def group_by_block():
        return blocks.toDF(*blocks.columns).groupBy("block")

    anchor_counts = group_by_block().applyInArrow(
        lambda block: _count_anchors(_Block(block), window, n_blocks),
        "bucket long, block long, tags binary, counts binary",
    )
    anchor_classes = anchor_counts.groupBy("bucket").applyInArrow(
        lambda counts: _classify_anchors(counts, collection_fragments),
        "bucket long, block long, verdicts binary",
    )
    fragments = (
        group_by_block()
        .cogroup(anchor_classes.groupBy("block"))
        .applyInArrow(
            lambda block, classes: _find_candidate_fragments(
                _Block(block), classes, window
            ),
            _FRAGMENTS_SCHEMA,
        )
    )
    scratch = qualify_path(spark, get_shared_folder(spark))
    find_ranges = partial(
        _find_duplicate_ranges,
        window=window,
        limit=collection_fragments,
        scratch=scratch,
    )
    by_anchor = fragments.repartition("anchor").sortWithinPartitions("anchor")
    duplicate_ranges = by_anchor.mapInArrow(
        find_ranges, "block long, start long, size long"
    )
    schema = StructType([*StructType.fromDDL(_RESULT_SCHEMA), *texts.schema[2:]])
    return (
        group_by_block()
        .cogroup(duplicate_ranges.groupBy("block"))
        .applyInArrow(
            lambda block, ranges: _remove_ranges(
                _Block(block), ranges, whole_characters
            ),
            schema,
        )
    )


def _profile_corpus(texts: DataFrame, window: int) -> tuple[int, DataFrame]:
    """Return the corpus size in bytes, and the id and ``digest`` of each exact duplicate of an earlier document."""
    with intermediate_tables(texts.sparkSession, "inventory") as store:
        hashed = texts.selectExpr(
            "doc_id", "length(text) AS size", "unhex(sha2(text, 256)) AS digest"
        )
        digests = store(hashed, "digests")
        groups = digests.filter(col("size") >= window).groupBy("digest")
        groups = groups.agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        originals = store(groups.filter("n > 1"), "originals")
        duplicates = (
            size_aware_join(digests, originals, ["digest"])
            .filter("doc_id > first")
            .select("doc_id", "digest")
        )
        return digests.agg(F.sum(col("size") + _ROW_BYTES)).first()[
            0
        ] or 0, materialize(duplicates, "copies")


class _Block:
    """A block's documents, concatenated in a deterministic order so that every pass sees the same offsets."""

    def __init__(self, rows: pa.Table):
        self.number = rows["block"][0].as_py()
        self.rows = rows.filter(rows["digest"].is_null()).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.data, self.offsets = flatten_binary_array(self.rows["text"])

        duplicate_markers = rows.filter(rows["digest"].is_valid())
        duplicate_keys = set(
            zip(
                duplicate_markers["doc_id"].to_pylist(),
                duplicate_markers["digest"].to_pylist(),
            )
        )
        self.is_copy = np.array(
            pc.is_in(self.rows["doc_id"], duplicate_markers["doc_id"].combine_chunks())
        )
        for row in np.flatnonzero(self.is_copy):
            digest = sha256(self.rows["text"][row].as_py()).digest()
            self.is_copy[row] = (
                self.rows["doc_id"][row].as_py(),
                digest,
            ) in duplicate_keys

    def fragments(self, window: int) -> Fragments:
        fragments = split_into_fragments(self.data, self.offsets, window)
        return fragments[
            ~np.repeat(
                self.is_copy, np.diff(np.searchsorted(fragments.starts, self.offsets))
            )
        ]

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        ids = self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        return ids[np.searchsorted(self.offsets, positions, "right") - 1]


def _count_anchors(block: _Block, window: int, n_buckets: int) -> pa.Table:
    """Count each anchor in the block, in ascending order. The high 32 bits select a bucket; the low 32 are the tag."""
    anchors, counts = np.unique(block.fragments(window).anchors, return_counts=True)
    buckets, sizes = np.unique(
        (anchors >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
    )

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        return to_binary_array(
            values.view(np.uint8), sizes_to_offsets(sizes) * values.itemsize
        ).cast(pa.binary())

    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": np.full(len(buckets), block.number),
            "tags": pack_by_bucket(anchors.astype(np.uint32)),
            "counts": pack_by_bucket(counts.astype(np.uint32)),
        }
    )


def _classify_anchors(bucket: pa.Table, limit: int) -> pa.Table:
    tags, offsets = flatten_binary_array(bucket["tags"])
    _, tag_indices = np.unique(tags.view(np.uint32), return_inverse=True)
    totals = np.bincount(
        tag_indices, flatten_binary_array(bucket["counts"])[0].view(np.uint32)
    )
    classes = np.select(
        [totals == 1, totals <= limit], [_UNIQUE, _RECURRING], _CROWDED
    ).astype(np.uint8)
    packed_classes = to_binary_array(classes[tag_indices], offsets // 4).cast(
        pa.binary()
    )
    return bucket.select(["bucket", "block"]).append_column("verdicts", packed_classes)


def _find_candidate_fragments(
    block: _Block, anchor_classes: pa.Table, window: int
) -> pa.Table:
    """Return the distinct candidate fragments, plus the ranges duplicated within the block, with null ``content``."""
    fragments = block.fragments(window)
    class_by_anchor, _ = flatten_binary_array(
        anchor_classes.sort_by("bucket")["verdicts"]
    )
    classes = class_by_anchor[np.unique(fragments.anchors, return_inverse=True)[1]]
    fragments = fragments[classes != _UNIQUE]
    is_hot = classes[classes != _UNIQUE] == _CROWDED

    rows = _to_fragment_table(block, fragments)
    is_duplicate = _is_later_duplicate(rows)
    windows = _to_fragment_table(
        block, fragments[is_hot & ~is_duplicate].single_windows(block.data, window)
    )
    is_duplicate_window = _is_later_duplicate(windows)

    candidates = pa.concat_tables(
        [rows.filter(~is_hot & ~is_duplicate), windows.filter(~is_duplicate_window)]
    )
    keys = ["anchor", "content", "doc_id", "block", "size"]
    candidates = (
        candidates.group_by(keys, use_threads=False)
        .aggregate([("start", "list")])
        .rename_columns([*keys, "starts"])
    )

    duplicates = pa.concat_tables(
        [rows.filter(is_duplicate), windows.filter(is_duplicate_window)]
    )
    starts, ends = _merged(duplicates, block)
    resolved_ranges = {
        "anchor": mix64((starts + (block.number << 32)).view(np.uint64)).view(np.int64),
        "block": np.full(len(starts), block.number),
        "size": ends - starts,
        "starts": pa.ListArray.from_arrays(np.arange(len(starts) + 1), starts),
    }
    return pa.concat_tables(
        [candidates, pa.table(resolved_ranges)], promote_options="default"
    )


def _to_fragment_table(block: _Block, fragments: Fragments) -> pa.Table:
    return pa.table(
        {
            "anchor": fragments.anchors.view(np.int64),
            "content": fragments.contents(block.data).cast(pa.binary()),
            "doc_id": block.doc_ids(fragments.starts),
            "block": np.full(len(fragments.starts), block.number),
            "size": fragments.sizes,
            "start": fragments.starts,
        }
    )


def _is_later_duplicate(rows: pa.Table) -> np.ndarray:
    content_ids = (
        rows["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    doc_ids = rows["doc_id"].to_numpy()
    min_doc_ids = np.full(len(rows), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    return doc_ids > min_doc_ids[content_ids]


def _find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window: int, limit: int, scratch: str
) -> Iterator[pa.RecordBatch]:
    """Batch anchor-sorted fragments into collections without splitting an anchor, and search each for duplicates."""
    pending, collection = [], []
    for batch in batches:
        is_resolved = batch["content"].is_null()
        yield _to_range_batch(pa.table(batch.filter(is_resolved)))
        rows = pa.concat_tables(
            [*pending, pa.table(batch.filter(pc.invert(is_resolved)))]
        )
        is_duplicate = _is_later_duplicate(rows)
        yield _to_range_batch(rows.filter(is_duplicate))
        rows = rows.filter(~is_duplicate)
        last_anchor_start = np.searchsorted(
            rows["anchor"].to_numpy(), batch["anchor"][-1].as_py()
        )
        collection.append(_filter_shared_anchors(rows[:last_anchor_start]))
        pending = [rows[last_anchor_start:]]
        if sum(map(len, collection)) >= limit:
            yield _search_collection(pa.concat_tables(collection), window, scratch)
            collection = []
    collection += map(_filter_shared_anchors, pending)
    if any(map(len, collection)):
        yield _search_collection(pa.concat_tables(collection), window, scratch)


def _filter_shared_anchors(rows: pa.Table) -> pa.Table:
    """Keep the rows whose anchor still has fragments from more than one document."""
    anchors = rows["anchor"].to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    return rows.filter(
        np.isin(
            anchors,
            anchors[1:][(anchors[1:] == anchors[:-1]) & (doc_ids[1:] != doc_ids[:-1])],
        )
    )


def _search_collection(rows: pa.Table, window: int, scratch: str) -> pa.RecordBatch:
    """Return the duplicate ranges in a collection.

    Suffixes that start with the same window are adjacent in the suffix array. In each such run, all but
    those from the earliest document are duplicates.
    """
    index = build_index(*flatten_binary_array(rows["content"]), scratch)
    matches_previous = index.common_prefixes >= window
    in_run = np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))
    fragments, starts = (values[in_run] for values in index.suffix_array())
    doc_ids = rows["doc_id"].to_numpy()[fragments]
    is_run_start = ~matches_previous[in_run]
    is_duplicate = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )

    # All windows of a fragment overlap, so its duplicate windows merge into a single range.
    first = np.full(len(rows), _MAX_DOC_ID)
    last = np.full(len(rows), -1)
    np.minimum.at(first, fragments[is_duplicate], starts[is_duplicate])
    np.maximum.at(last, fragments[is_duplicate], starts[is_duplicate])
    has_match = last >= 0
    return _to_range_batch(
        rows.filter(has_match),
        first[has_match],
        last[has_match] - first[has_match] + window,
    )


def _to_range_batch(
    rows: pa.Table, offsets: np.ndarray | None = None, sizes: np.ndarray | None = None
) -> pa.RecordBatch:
    """Return one range per fragment occurrence: the whole fragment, or ``sizes`` bytes at ``offsets`` within it."""
    occurrences = rows["starts"].combine_chunks()
    row_indices = occurrences.value_parent_indices().to_numpy()
    starts = occurrences.flatten().to_numpy()
    return pa.record_batch(
        {
            "block": rows["block"].to_numpy()[row_indices],
            "start": starts if offsets is None else starts + offsets[row_indices],
            "size": (rows["size"].to_numpy() if sizes is None else sizes)[row_indices],
        }
    )


def _merged(ranges: pa.Table, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    starts = ranges["start"].to_numpy()
    return merge_ranges(starts, starts + ranges["size"].to_numpy(), block.offsets)


def _trim_to_character_boundaries(
    starts: np.ndarray, ends: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation_byte = np.pad(data & 0xC0 == 0x80, (0, 1))
    for _ in range(3):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    return starts[starts < ends], ends[starts < ends]


def _remove_ranges(block: _Block, ranges: pa.Table, whole_characters: bool) -> pa.Table:
    duplicate_docs = pa.table(
        {"start": block.offsets[:-1], "size": np.diff(block.offsets)}
    ).filter(block.is_copy)
    starts, ends = _merged(
        pa.concat_tables([duplicate_docs, ranges.select(["start", "size"])]), block
    )
    if whole_characters:
        starts, ends = _trim_to_character_boundaries(starts, ends, block.data)
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    run_lengths = np.diff(
        np.r_[0, np.column_stack((starts, ends)).ravel(), len(block.data)]
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = to_binary_array(
        block.data[keep_mask],
        block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
    )
    columns = {
        "doc_id": block.rows["doc_id"],
        "n_bytes": np.diff(block.offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": deduplicated.cast(pa.binary()),
    }
    return pa.table(
        columns
        | {
            name: block.rows[name]
            for name in block.rows.column_names
            if name == "carried"
        }
    )

"""Check the column-wise BWT index against sorted suffixes, and substring deduplication against brute force."""

import os
import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.arrays import flatten_binary_array
from airtally.llm.bwt import build_index
from airtally.llm.fragments import split_into_fragments
from airtally.llm.inputs import read_table
from airtally.llm.repeats import deduplicate_substrings
from tests.builders import table
from tests.compare import assert_rows, sort_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=14).map(bytes)


def brute_force_repeats(rows, window):
    encoded = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen, result = {}, []
    for doc_id, sort_key, text in sorted(encoded, key=lambda row: row[1]):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen.setdefault(text[start : start + window], sort_key) < sort_key:
                duplicate_mask[start : start + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_rows(result)


def collect_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    )


@settings(deadline=None)
@given(
    strings=st.lists(STRINGS, min_size=1, max_size=12),
    page_rows=st.sampled_from([1, 5, 16, 1000]),
)
def test_index_matches_sorted_suffixes(tmp_path_factory, strings, page_rows):
    scratch_dir = tmp_path_factory.mktemp("columns")
    index = build_index(
        *flatten_binary_array(pa.array(strings)), scratch_dir.as_uri(), page_rows
    )
    positions = list(zip(*(values.tolist() for values in index.suffix_array())))
    suffixes = [strings[string_id][start:] for string_id, start in positions]
    assert sorted(positions) == [
        (n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) + 1)
    ]
    assert suffixes == sorted(suffixes)
    assert list(index.common_prefixes) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert all(
        strings[n][start - 1] == symbol
        for (n, start), symbol in zip(positions, index.symbols)
        if start
    )
    assert not list(scratch_dir.iterdir())


@given(
    texts=st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=5),
    window=st.integers(1, 20),
)
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    data, offsets = flatten_binary_array(pa.array(texts))
    fragments = split_into_fragments(data, offsets, window)
    starts = []
    anchors = {}
    for fragment_start, size, anchor in zip(
        fragments.starts, fragments.sizes, fragments.anchors
    ):
        for start in range(fragment_start, fragment_start + size - window + 1):
            starts.append(start)
            assert (
                anchors.setdefault(data[start : start + window].tobytes(), anchor)
                == anchor
            )
    assert starts == [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - window + 1)
    ]


def test_matches_require_fifty_bytes_and_stop_at_document_boundaries(spark):
    text = "".join(f"{n:02d}" for n in range(50))
    result_df = deduplicate_substrings(
        documents(
            spark, [text, f"[{text[:49]}]", f"<{text[:50]}>", text[:30], text[30:60]]
        )
    )
    assert [spans for _, _, spans, _ in collect_results(result_df)] == [
        [],
        [],
        [(1, 51)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes", "collection"),
    [(50, 1 << 22, 9999), (50, 4000, 8), (7, 3000, 40)],
)
def test_deduplication_matches_brute_force_across_block_and_collection_sizes(
    spark, settings, window, block_bytes, collection
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(1)
    passage = generate_prose(0, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 70,
        "ab" * 200,
        "ba" * 90,
        passage + passage,
        *[generate_prose(1, 30)] * 20,
    ]
    texts += [replace_random_words(passage, n, 2) for n in range(30)]
    texts += [
        generate_prose(n, 9)
        + passage[rng.randrange(50) : rng.randrange(60, 140)]
        + generate_prose(-n, 9)
        for n in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[12],
        (None, passage),
        (None, generate_prose(99, 30)),
        (600, generate_prose(98, 30)),
        (600, "Also " + generate_prose(98, 30)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "block", "spans", "kept", "carried"
    )
    result_df = deduplicate_substrings(
        docs_df, window, block_bytes=block_bytes, collection_fragments=collection
    )
    assert collect_results(result_df) == brute_force_repeats(rows, window)


def test_long_texts_and_passthrough_columns_are_shuffled_once(spark):
    long_text = generate_prose(1, 60_000)
    rows = [(1, long_text), (2, replace_random_words(long_text, 1, 500))]
    result_df = deduplicate_substrings(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, rows), "kept"),
        carry=["kept"],
        block_bytes=100_000,
    )
    assert collect_results(result_df) == brute_force_repeats(rows, 50)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
    assert result_df.first().carried.kept == "clutter"


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs_df = documents(spark, ["ĩ" + "x" * 50 + "é", "é" + "x" * 50 + "è"])
    assert collect_results(deduplicate_substrings(docs_df))[1][2] == [(1, 53)]
    assert collect_results(deduplicate_substrings(docs_df, whole_characters=True))[1][
        2:
    ] == ([(2, 52)], "éè".encode())


@pytest.mark.parametrize("texts", [[], [None], ["short", "short"]])
def test_handles_input_without_a_full_window(spark, texts):
    assert collect_results(
        deduplicate_substrings(documents(spark, texts))
    ) == brute_force_repeats(enumerate(texts), 50)


def test_repeated_passages_query_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_repeats(
        collect_rows(read_table(spark, sample.folder, "documents"), "doc_id", "text"),
        50,
    )
    assert_rows(
        queries.repeated_passages(spark, sample.folder),
        [
            (doc_id, size, size - len(text), len(spans), sha256(text).hexdigest())
            for doc_id, size, spans, text in expected
        ],
    )

"""Tests comparing the prefix-filtered join with a brute-force sliding-window search. Benchmark items are synthetic."""

import random
import re

import pytest

from airtally import workspace
from airtally.llm import queries
from airtally.llm.decontamination import find_contamination, is_contaminated
from airtally.llm.statements import BENCHMARK_CONTAMINATION_SQL
from airtally.operators.skew import BROADCAST_LIMIT_SETTING
from tests.builders import table
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window):
    words = reference_tokenize(text)
    hit_mask = bytearray(len(words))
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if size and tuple(words[start : start + size]) in ngrams:
                hit_mask[start : start + size] = b"x" * size
                matched_ids.add(item_id)
    return (
        len(words),
        hit_mask.count(b"x"),
        [match.span() for match in re.finditer(b"x+", hit_mask)],
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("window", "shingle", "broadcast_bytes"), [(13, 4, 1 << 20), (5, 2, -1)]
)
def test_hits_match_brute_force_with_and_without_broadcasts(
    spark, settings, window, shingle, broadcast_bytes
):
    settings({BROADCAST_LIMIT_SETTING: str(broadcast_bytes)})
    rng = random.Random(window)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B", "b,", "é", "É", "7"], k=n_words))

    items = [
        (n, generate_text(size))
        for n, size in enumerate([2, 3, 4, 5, 12, 13, 14, 30, 30, 30])
    ]
    items += [
        (10, None),
        (11, "?!"),
        (12, "X" * 3000),
        (13, items[7][1]),
        items[8],
        (None, "a a a 7 7"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(item for _, item in items)]
    texts += [
        f"{generate_text(8)} {rng.choice(items[:10])[1][rng.randrange(8) :]} {generate_text(n % 9)}"
        for n in range(80)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "doc", "words", "token", "item_id", "n_words"
    )
    rows = (
        find_contamination(docs, table(spark, ITEMS_SCHEMA, items), window, shingle)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_words, row.n_hit, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in rows
    ]
    assert actual == [brute_force_contamination(text, items, window) for text in texts]


def test_flags_contamination_at_threshold_boundaries_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_materialize = workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_materialize(df, *args),
    )
    item = generate_prose(0, 13)
    rows = [
        (1, f"{generate_prose(1, 247)} {item}"),
        (2, f"{generate_prose(1, 248)} {item}"),
        (3, item.rpartition(" ")[0]),
    ]
    rows += [
        (4, f"{generate_prose(1, 200_000)} {item}"),
        (5, item),
        (5, item),
        (None, item),
        (6, None),
    ]
    result_df = find_contamination(
        table(spark, DOCS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    expected = [
        (1, 260, 13, True),
        (2, 261, 13, False),
        (3, 12, 0, False),
        (4, 200_013, 13, False),
    ]
    expected += [(5, 13, 13, True), (None, 13, 13, True), (6, 0, 0, False)]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", is_contaminated()), expected
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b")])
    ).isEmpty()
    assert_rows(
        find_contamination(documents(spark, ["a b"]), table(spark, ITEMS_SCHEMA, [])),
        [(0, 2, 0, [], [])],
    )


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.benchmark_contamination(spark, sample.folder)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, sample.folder)
    assert not result_df.where("contaminated").isEmpty()

"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from collections import defaultdict

import pytest

from airtally.llm import queries
from airtally.llm.chat import ChatTemplate, rotate_perspectives
from airtally.llm.inputs import read_table
from tests.builders import table
from tests.compare import collect_rows
from tests.llm.corpus import get_physical_plan, generate_prose, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    system="S:", assistant="A:", named_user="%s:", end="$", separator="|"
)


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "Bo Li", "Oui 😀"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hé"),
        (1, 2, "cy", "Hm"),
    ]
    result_df = rotate_perspectives(
        table(spark, TURNS_SCHEMA, [*turns, (1, 4, "ann", "Bye")]), COMPACT_TEMPLATE
    )
    assert {
        row.perspective: (row.text, get_loss_span_texts(row))
        for row in result_df.collect()
    } == {
        "ann": ("S:Be kind$|A:Hé$|cy:Hm$|Bo_Li:Oui 😀$|A:Bye$|", ["Hé$", "Bye$"]),
        "cy": ("S:Be kind$|ann:Hé$|A:Hm$|Bo_Li:Oui 😀$|ann:Bye$|", ["Hm$"]),
        "Bo Li": ("S:Be kind$|ann:Hé$|cy:Hm$|A:Oui 😀$|ann:Bye$|", ["Oui 😀$"]),
    }
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_prose(1, 100_000)
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "tie"),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
    ]
    rows += [(None, 0, None, None), (2, 0, "system", "alone"), (3, 0, "a", long_text)]
    turns = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows),
        "part",
        "speaker",
        "turns",
        "perspective",
        "count",
    )
    actual = rotate_perspectives(turns, COMPACT_TEMPLATE).collect()
    assert {
        (row.conv_id, row.perspective): (row.text, get_loss_span_texts(row))
        for row in actual
    } == {
        (None, "unknown"): ("A:$|a:tie$|b:tie$|a:last$|", ["$"]),
        (None, "a"): ("unknown:$|A:tie$|b:tie$|A:last$|", ["tie$", "last$"]),
        (None, "b"): ("unknown:$|a:tie$|A:tie$|a:last$|", ["tie$"]),
        (2, None): ("S:alone$|", []),
        (3, "a"): (f"A:{long_text}$|", [f"{long_text}$"]),
    }
    assert rotate_perspectives(turns.limit(0)).isEmpty()


@pytest.mark.parametrize("length", [2, 1024, 1025, 20_000])
def test_each_perspective_includes_all_turns_regardless_of_length(spark, length):
    messages = [("first" if n == 0 else "ab"[n % 2], f"t{n}") for n in range(length)]
    result_df = rotate_perspectives(
        table(
            spark,
            TURNS_SCHEMA,
            [(1, n, *message) for n, message in enumerate(messages)],
        ),
        COMPACT_TEMPLATE,
    )
    rows = result_df.collect()
    assert sorted(row.perspective for row in rows) == sorted(
        {role for role, _ in messages}
    )
    for row in rows:
        assert (row.part, row.n_turns) == (0, length)
        assert row.text == "".join(
            f"{'A' if role == row.perspective else role}:{text}$|"
            for role, text in messages
        )
        assert get_loss_span_texts(row) == [
            f"{text}$" for role, text in messages if role == row.perspective
        ]


def test_splits_large_conversations_into_bounded_parts_without_losing_turns(spark):
    turn_number_fns = {1: lambda n: n, 2: lambda n: 7, 3: lambda n: None}
    rows = [
        (conv_id, turn_number_fn(n), "abc"[n % 3], f"t{n}")
        for conv_id, turn_number_fn in turn_number_fns.items()
        for n in range(600)
    ]
    parts = (
        rotate_perspectives(
            table(spark, TURNS_SCHEMA, rows), COMPACT_TEMPLATE, turns_per_part=20
        )
        .orderBy("part")
        .collect()
    )
    assert max(row.n_turns for row in parts) <= 40
    loss_turns = [
        (row.conv_id, row.perspective, text)
        for row in parts
        for text in get_loss_span_texts(row)
    ]
    assert sorted(loss_turns) == sorted(
        (conv_id, role, f"{text}$") for conv_id, _, role, text in rows
    )
    assert [
        text for conv_id, role, text in loss_turns if (conv_id, role) == (1, "a")
    ] == [f"t{n}$" for n in range(0, 600, 3)]


def test_deduplicates_heavily_repeated_conversations(spark):
    roles = ["system", *["user", "assistant"] * 3, "user"]
    unique_df = table(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, n, role, f"t{n}")
            for conv_id in (1, None)
            for n, role in enumerate(roles)
        ],
    )
    duplicated_df = unique_df.crossJoin(spark.range(3000)).drop("id")
    expected, actual = (
        rotate_perspectives(turns, COMPACT_TEMPLATE).collect()
        for turns in (unique_df, duplicated_df)
    )
    assert [row.n_turns for row in actual] == [8] * 4
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_splits_tied_turn_numbers_into_consecutive_parts(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (conv_id, n // 30 if n < 90 else None, "a", f"t{n:03}")
        for conv_id in (1, None)
        for n in range(110)
    ]
    parts = (
        rotate_perspectives(
            table(spark, TURNS_SCHEMA, rows[::-1] * 2),
            COMPACT_TEMPLATE,
            turns_per_part=20,
        )
        .orderBy("part")
        .collect()
    )
    expected = [
        [f"t{n:03}$" for n in range(110)][start : start + 20]
        for start in range(0, 110, 20)
    ]
    for conv_id in (1, None):
        assert [
            get_loss_span_texts(row) for row in parts if row.conv_id == conv_id
        ] == expected


def test_short_conversation_is_one_part_regardless_of_turn_numbers(spark):
    turn_numbers = {
        1: (1022, 1023, 1024),
        2: (-5000, 10**12, 2**63 - 1),
        3: (5000, 9000, None),
    }
    messages = [("system", "s"), ("u", "q"), ("a", "r")]
    rows = [
        (conv_id, n, *message)
        for conv_id in turn_numbers
        for n, message in zip(turn_numbers[conv_id], messages)
    ]
    actual = (
        rotate_perspectives(table(spark, TURNS_SCHEMA, rows), COMPACT_TEMPLATE)
        .filter("perspective = 'a'")
        .collect()
    )
    assert sorted((row.conv_id, row.text) for row in actual) == [
        (conv_id, "S:s$|u:q$|A:r$|") for conv_id in turn_numbers
    ]


def test_later_parts_start_with_context_excluded_from_loss(spark):
    roles = {
        None: "system system u a u a u a system a".split(),
        1: "u a u a".split(),
        2: "u a u".split(),
    }
    rows = [
        (conv_id, 1000 * n, role, f"t{n}")
        for conv_id in roles
        for n, role in enumerate(roles[conv_id])
    ]
    actual = rotate_perspectives(
        table(spark, TURNS_SCHEMA, rows * 2), COMPACT_TEMPLATE, turns_per_part=3
    ).collect()
    assert {
        (row.conv_id, row.part, row.perspective): (row.text, get_loss_span_texts(row))
        for row in actual
    } == {
        (None, 0, "u"): ("S:t0$|S:t1$|A:t2$|", ["t2$"]),
        (None, 1, "a"): ("S:t0$|S:t1$|u:t2$|A:t3$|u:t4$|A:t5$|", ["t3$", "t5$"]),
        (None, 1, "u"): ("S:t0$|S:t1$|A:t2$|a:t3$|A:t4$|a:t5$|", ["t4$"]),
        (None, 2, "a"): ("S:t0$|S:t1$|A:t5$|u:t6$|A:t7$|S:t8$|", ["t7$"]),
        (None, 2, "u"): ("S:t0$|S:t1$|a:t5$|A:t6$|a:t7$|S:t8$|", ["t6$"]),
        (None, 3, "a"): ("S:t0$|S:t1$|A:t7$|S:t8$|A:t9$|", ["t9$"]),
        (1, 0, "u"): ("A:t0$|a:t1$|A:t2$|", ["t0$", "t2$"]),
        (1, 0, "a"): ("u:t0$|A:t1$|u:t2$|", ["t1$"]),
        (1, 1, "a"): ("u:t2$|A:t3$|", ["t3$"]),
        (2, 0, "u"): ("A:t0$|a:t1$|A:t2$|", ["t0$", "t2$"]),
        (2, 0, "a"): ("u:t0$|A:t1$|u:t2$|", ["t1$"]),
    }


def test_query_loss_spans_match_speaker_turns_on_sample_data(spark, sample):
    expected = defaultdict(list)
    for conv_id, _, role, text in collect_rows(
        read_table(spark, sample.folder, "conversations").filter("role <> 'system'")
    ):
        expected[conv_id, role].append(text + "<|im_end|>")
    rows = queries.chat_perspectives(spark, sample.folder).collect()
    assert (
        len(rows) == len(expected)
        and {(row.conv_id, row.perspective): get_loss_span_texts(row) for row in rows}
        == expected
    )

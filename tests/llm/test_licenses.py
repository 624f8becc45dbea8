"""Tests for license notice detection and SPDX expression parsing. All notices and SPDX tags are synthetic test data."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.inputs import read_table
from airtally.llm.license_expressions import evaluate_expression, to_postfix
from airtally.llm.licenses import (
    NOTICE_PHRASES,
    SPDX_TAG,
    LicenseScanner,
    scan_licenses,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "CC",
    "by",
    "nc",
    "All rights",
    "reserved",
    "SPDX-License-Identifier:",
    "MIT",
    "or",
    "(",
    "é",
    " ",
    "-",
    "\n",
]


def reference_phrase_matches(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (n, p)
        for p in phrases
        for n in range(len(words))
        if words[n : n + p.count(" ") + 1] == p.split()
    ]
    return len(words), sorted(matches)


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30), st.sampled_from(["", " "])
)
def test_scanner_finds_all_phrase_occurrences(fragments, separator):
    n_words, notices = LicenseScanner().scan(separator.join(fragments).encode())
    assert (
        n_words,
        sorted(notice[:2] for notice in notices),
    ) == reference_phrase_matches(
        separator.join(fragments), [*NOTICE_PHRASES, SPDX_TAG]
    )


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a OR b AND c WITH d", "a b c d with and or"),
        ("(a OR b) AND c", "a b or c and"),
        ("a and b and c", "a b and c and"),
        ("((GPL-2.0+)) */ trailing", "gpl-2.0+"),
        ("MIT. And so on", "mit"),
    ],
)
def test_to_postfix_respects_operator_precedence(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1),
        ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.6),
        ("GPL-2.0+ WITH Classpath-exception-2.0", {"gpl"}, 0.3),
        (
            "(CC0-1.0 OR MIT) AND CC-BY-NC-SA-4.0",
            {"public-domain", "mit", "cc-by-nc"},
            0.9,
        ),
        ("LicenseRef-Mitten OR Mitten", {"unknown"}, 0.9),
    ],
)
def test_or_takes_min_restriction_while_and_takes_max(
    expression, families, restriction
):
    terms = evaluate_expression(expression)
    assert (terms.families, terms.restriction) == (families, restriction)


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_assigns_license_labels_and_restriction_scores(spark):
    cases = [
        (None, 0, [], 0.0),
        ("", 0, [], 0.0),
        ("Soccc bye, écc by", 4, [], 0.0),
        ("GNU Lesser General Public License", 5, ["gpl", "lgpl"], 0.4),
        (
            "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0\nbody",
            12,
            ["cc-by", "cc-by-nc", "mit"],
            0.1,
        ),
        ("SPDX-License-Identifier: (MIT", 4, ["unknown"], 0.9),
        (
            generate_prose(1, 200_000) + " ALL  rights\nreserved",
            200_003,
            ["reserved"],
            1.0,
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[0] for case in cases]), "notices", "labels", "n_words"
    )
    result_df = scan_licenses(docs.union(docs)).select(
        "doc_id", "n_words", "labels", "restriction"
    )
    assert_rows(result_df, 2 * [(n, *case[1:]) for n, case in enumerate(cases)])
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(scan_licenses(docs)).count("scan(") == 1
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_reports_common_notices_in_sample_data(spark, sample):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample.folder, "documents"), "doc_id", "text"
    ):
        n_words, matches = reference_phrase_matches(text, queries.BASE_PHRASES)
        position_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                *position_bounds,
                ",".join(sorted({NOTICE_PHRASES[p] for _, p in matches})),
            )
        )
    result_df = queries.license_notices(spark, sample.folder)
    assert_rows(result_df.drop("labels", "score"), expected)
    for base_labels, labels, score in collect_rows(
        result_df, "base_labels", "labels", "score"
    ):
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )

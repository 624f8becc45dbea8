"""Check token counts against the reference ``tokenizers`` library."""

import json
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.inputs import read_table, resolve_tokenizer_path
from airtally.llm.token_counts import STABLE_CHARACTERS, TokenCounter, count_tokens
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "the",
    "12",
]


@cache
def counters(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return TokenCounter(tokenizer_json), lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(STABLE_CHARACTERS, max_size=6)
        | st.text(max_size=2)
    )
)
def test_count_matches_reference_for_arbitrary_text(name, parts):
    counter, reference_count = counters(name)
    assert counter.count("".join(parts)) == reference_count("".join(parts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_matches_reference_for_every_stable_character(name):
    counter, reference_count = counters(name)
    for character in STABLE_CHARACTERS:
        text = f"a{character}b {character}{character}1.{character}!  {character}"
        assert counter.count(text) == reference_count(text), hex(ord(character))


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token():
    spec = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    spec["added_tokens"] = []
    spec["model"]["vocab"] = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    counter = TokenCounter(json.dumps(spec))
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.count("abc") == 2


def test_known_whole_tokens_skip_bpe_merges():
    merged = []
    counters(TOKENIZER_FILES[0])[0].count(
        "The cat zqxjv sat.", lambda pre_token: merged.append(pre_token) or 1
    )
    assert merged == ["zqxjv"]


def test_counts_edge_case_long_and_duplicate_texts_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens")
    counts_df = count_tokens(
        docs_df.union(docs_df), resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).select("doc_id", "n_tokens")
    assert_rows(
        counts_df, 2 * list(enumerate(map(counters(TOKENIZER_FILES[0])[1], texts)))
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()


def test_token_counts_query_matches_reference_on_sample(spark, sample):
    reference_count = counters(TOKENIZER_FILES[0])[1]
    texts = collect_rows(
        read_table(spark, sample.folder, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), reference_count(text)) for doc_id, text in texts
    ]
    assert_rows(
        queries.token_counts(spark, sample.folder),
        [(*row, row[2] > 2048) for row in counts],
    )

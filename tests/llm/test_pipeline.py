"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import pytest

import corpus_pipeline
from airtally.llm.inputs import read_table, resolve_tokenizer_path
from airtally.llm.pieces import decode_pieces
from airtally.llm.queries import PIECE_MODEL
from airtally.workspace import materialize
from tests.builders import table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = {n: generate_prose(n, 150) for n in range(40)}
LOW_QUALITY_DOCS = {
    n: generate_prose(n, 150).upper().replace(" ", "!! ") for n in range(40, 60)
}
DUPLICATE_DOCS = {60: CLEAN_DOCS[1], 61: replace_random_words(CLEAN_DOCS[2], 1, 1)}
REPEATED_PASSAGE_DOCS = {
    62: f"{generate_prose(62, 80)} <{CLEAN_DOCS[3][:400]}> {generate_prose(-63, 80)}",
    63: CLEAN_DOCS[4][:500],
}
BENCHMARK_ITEM = generate_prose(900, 30)
CONTAMINATED_DOCS = {64: f"{generate_prose(64, 100)} {BENCHMARK_ITEM}"}


def make_docs(spark, texts):
    return table(
        spark,
        SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or 0)
            for doc_id, text in texts
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_docs(
            spark,
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | REPEATED_PASSAGE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
        ),
        "labels": table(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, folder):
    docs, dropped_ids = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()}
        )
    assert dropped_ids == [
        set(LOW_QUALITY_DOCS),
        set(DUPLICATE_DOCS),
        {63},
        set(CONTAMINATED_DOCS),
    ]
    assert_rows(
        docs,
        make_docs(
            spark,
            (
                CLEAN_DOCS
                | {62: f"{generate_prose(62, 80)} <> {generate_prose(-63, 80)}"}
            ).items(),
        ),
    )

    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, folder), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert_rows(
        decoded_df.select("doc_id", "text"), 2 * collect_rows(docs, "doc_id", "text")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, generate_prose(1, 30)),
        (200, generate_prose(2, 30_000)),
        *[(201, "Said twice.")] * 2,
    ]
    docs = with_conflicting_columns(
        make_docs(spark, texts),
        "row",
        "score",
        "kept",
        "spans",
        "carried",
        "salt",
        "ids",
    )
    result_df = stage(spark, docs, folder)
    if name == "encoding":
        assert_rows(result_df.filter("rank = 1 AND round_trip").select("doc_id"), docs)
    else:
        assert result_df.columns == docs.columns
        assert_rows(result_df, docs)
    assert stage(spark, docs.limit(0), folder).isEmpty()

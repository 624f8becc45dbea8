"""Filter, deduplicate, decontaminate and tokenize raw documents. Part of ``airtally.llm``.

Each stage takes the previous stage's output and the directory containing the other input tables. Every
stage except the last preserves its input columns, regardless of their names. Empty input produces empty
output; see the operators' docstrings for details on null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airtally.llm.decontamination import find_contamination, is_contaminated
from airtally.llm.inputs import read_table, resolve_tokenizer_path
from airtally.llm.near_duplicates import group_near_duplicates
from airtally.llm.pieces import sample_segmentations
from airtally.llm.quality import fit_quality_model, score_quality
from airtally.llm.queries import MIN_QUALITY, PIECE_MODEL, training_labels
from airtally.llm.repeats import deduplicate_substrings
from airtally.operators.skew import size_aware_join
from airtally.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null text is scored as empty; all documents are kept if there are no labels."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_in_struct(docs), model)
        .filter(col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Rows with no words or a null ID are always kept."""
    return _exclude_docs(docs, group_near_duplicates(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop any documents this empties. Other rows are unchanged."""
    deduped_df = deduplicate_substrings(
        _wrap_in_struct(docs), carry=["row"], whole_characters=True
    )
    has_duplicates = size("spans") > 0
    text = col("kept").cast("string")
    row = col("carried.row")
    updated_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(~has_duplicates | (length("kept") > 0))
    return filtered_df.select(
        when(has_duplicates, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop document IDs where at least 5% of the words overlap the benchmark. Null texts and IDs are kept."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, contamination_df.filter(is_contaminated()))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct encodings per document. Null or empty text yields a single empty encoding."""
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a struct to avoid name collisions with an operator's columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return size_aware_join(
        _wrap_in_struct(docs), excluded_df.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")

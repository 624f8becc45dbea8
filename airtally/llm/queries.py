"""Queries that run each operator on a full table in a corpus folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    flatten,
    length,
    sha2,
    size,
)

from airtally.llm.chat import rotate_perspectives
from airtally.llm.decontamination import find_contamination, is_contaminated
from airtally.llm.html_text import extract_text
from airtally.llm.inputs import read_table, resolve_tokenizer_path, to_utf8_bytes
from airtally.llm.licenses import scan_licenses
from airtally.llm.near_duplicates import group_near_duplicates
from airtally.llm.pieces import sample_segmentations
from airtally.llm.quality import fit_quality_model, score_quality
from airtally.llm.repeats import deduplicate_substrings
from airtally.llm.token_counts import count_tokens
from airtally.llm.top_k import quantize, top_inner_products

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.5
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    n_bytes = length(to_utf8_bytes("text")).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's article text and its length in characters."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with scores and a round-trip check."""
    samples = sample_segmentations(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return samples.withColumn("n_pieces", size("ids").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes in 50-byte windows duplicated from earlier documents, and hash each document's remaining text."""
    return deduplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the three most common notices in each document, and report all its licences and its restriction score."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct(flatten("base.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, folder))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each conversation into one training example per participant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap in words, a digest of the matched items and a contamination flag."""
    overlaps = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using four-word shingles, and flag the document to keep in each group."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1

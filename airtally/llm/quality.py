"""Score document quality with a sparse rule ensemble over text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from airtally.llm.inputs import use_small_batches
from airtally.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from airtally.llm.text_statistics import STATISTICS, statistics_column

MAX_TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    Only their statistics are collected to the driver. Labels other than 0 and 1, and rows with a null id,
    are ignored. Ids are deduplicated, keeping the lowest label. With no labels, every text scores 0.5.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    doc_labels = labels.select(
        col(doc_id).alias("doc_id"), col(label).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    features = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", statistics_column("text").alias("values")
    )
    train_df = (
        features.groupBy("doc_id", "label")
        .agg(F.min("values").alias("values"))
        .select("label", "values.*")
    )
    train_table = train_df.toArrow().sort_by(
        [(name, "ascending") for name in train_df.columns]
    )
    feature_matrix = np.column_stack(
        [train_table[name].to_numpy() for name in STATISTICS]
    )
    return fit_rule_ensemble(
        feature_matrix, train_table["label"].to_numpy(), STATISTICS
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the document's full text.

    Null text is scored as an empty string, and identical texts get the same score. Does not shuffle.
    """
    use_small_batches(docs.sparkSession)
    return docs.withColumn("score", statistics_column(text)).withColumn(
        "score", model.probability(col("score"))
    )

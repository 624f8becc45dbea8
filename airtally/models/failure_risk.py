"""Predict a request's failure probability with a logistic regression on province code, hour and fee band."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from airtally import files
from airtally.operators.provinces import with_province
from airtally.sinks.layout import union_by_name
from airtally.workspace import materialize

FEATURE_COLUMNS = ("province_code", "hour", "fee_band")
# Fee bands follow currency denominations, where customers' choices and operators' limits tend to fall.
FEE_BAND_BOUNDARIES = (1, 2, 5, 10, 20, 50, 100, 200, 500, 1000)
# Features are hashed, so the model size is fixed however many unknown province codes the history has.
NUM_FEATURES = 1 << 15
# Prior scale of the effects on the log odds. Effects of rare values are shrunk towards zero.
TYPICAL_EFFECT = 0.5
_PROBABILITY_EPSILON = 1e-6


def train(requests: DataFrame, path: str) -> None:
    """Fit the model to past requests and save it at a new ``path``, as a table of each feature value's effect.

    Requests with the same features and label are aggregated into one weighted example, so the history
    is read once and the optimizer iterates over only a few thousand rows.
    """
    observed = (
        _with_fee_band(requests)
        .groupBy(*FEATURE_COLUMNS, expr("double(NOT is_success) AS label"))
        .count()
    )
    # One extra example per label, with null features, keeps the fit finite if nothing ever failed.
    pseudo_counts = requests.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS assumed(label, count)"
    )
    examples = materialize(
        observed.unionByName(pseudo_counts, allowMissingColumns=True), "examples"
    )
    (total_weight,) = examples.agg(F.sum("count")).first()
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        standardization=False,
        regParam=1 / (TYPICAL_EFFECT**2 * total_weight),
        tol=1e-4,
    )
    model = regression.fit(_with_hashed_features(examples))
    # Each row has one non-null feature, except for an all-null row that holds the intercept.
    feature_values = union_by_name(
        examples.select(feature) for feature in FEATURE_COLUMNS
    ).distinct()
    log_odds = vector_to_array("rawPrediction")[1]
    has_feature = expr(" OR ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS))
    effect = when(has_feature, log_odds - model.intercept).otherwise(log_odds)
    model.transform(_with_hashed_features(feature_values)).select(
        *FEATURE_COLUMNS, effect.alias("effect")
    ).write.parquet(path)


def is_model_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``train`` has saved a model at this path."""
    return bool(files.children(spark, path, "*.parquet"))


def score(requests: DataFrame, path: str) -> DataFrame:
    """Add each request's ``fail_probability``, as predicted by the model saved at ``path``."""
    effects = requests.sparkSession.read.parquet(path)
    intercept = (
        effects.filter(
            " AND ".join(f"{feature} IS NULL" for feature in FEATURE_COLUMNS)
        )
        .first()
        .effect
    )
    scored = _with_fee_band(requests).withColumn("log_odds", lit(intercept))
    for feature in FEATURE_COLUMNS:
        scored = scored.join(effects.select(feature, "effect"), feature, "left")
        scored = scored.withColumn(
            "log_odds", expr("log_odds + coalesce(effect, 0)")
        ).drop("effect")
    probability = 1 / (1 + exp(-col("log_odds")))
    clamped = greatest(
        lit(_PROBABILITY_EPSILON), least(lit(1 - _PROBABILITY_EPSILON), probability)
    )
    return scored.select(*requests.columns, clamped.alias("fail_probability"))


def compare_expected_failures(scored: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return actual and expected failures per day and province code, with the z-score of their difference."""
    probability = col("fail_probability")
    failures = count_if(~col("is_success"))
    expected = F.sum(probability)
    daily_stats = scored.groupBy("day", "province_code").agg(
        count("*").alias("request_count"),
        failures.alias("fail_count"),
        expected.alias("expected_fail_count"),
        ((failures - expected) / sqrt(F.sum(probability * (1 - probability)))).alias(
            "z_score"
        ),
    )
    return with_province(daily_stats, provinces).select(
        "day", "province_code", "province", *daily_stats.columns[2:]
    )


def _with_fee_band(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "fee_band",
        expr(" + ".join(f"int(fee >= {boundary})" for boundary in FEE_BAND_BOUNDARIES)),
    )


def _with_hashed_features(rows: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        categoricalCols=["fee_band"],
        outputCol="features",
    )
    return hasher.setNumFeatures(NUM_FEATURES).transform(rows)

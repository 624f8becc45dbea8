"""Queries that analyse top-up failures by province, time and cause."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import failure_risk, spike_causes
from airtally.operators import failures
from airtally.operators.facts import parse_failure_facts
from airtally.operators.messages import POSITION_KEYS, REQUEST
from airtally.sources.tables import Tables
from airtally.workspace import new_folder_path


def failure_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each province's failures by result code to identify the main causes."""
    tables = Tables(spark, folder)
    return failures.failure_code_breakdown(
        parse_failure_facts(tables.log()), tables.provinces()
    )


def failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each province's runs of high-failure hours into incidents with a start, end and affected amount."""
    return failures.failure_incidents(Tables(spark, folder).archive_facts())


def failure_drift_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an hourly drift score per province that accumulates while the failure rate is elevated."""
    return failures.failure_drift_alarms(Tables(spark, folder).archive_facts(REQUEST))


def province_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of an hour or more in a province's requests, to detect outages that failure counts miss."""
    tables = Tables(spark, folder)
    return failures.province_silences(tables.archive_facts(REQUEST), tables.provinces())


def explain_failure_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find failure spikes and the combinations of province, service, code and fee that best explain each."""
    tables = Tables(spark, folder)
    return spike_causes.explain_failure_spikes(
        tables.archive_facts(), tables.provinces()
    )


def predict_request_failure(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return each log request's outcome and failure probability, scored by a model trained on the archive.

    If a model is already saved at the ``model`` path, it is reused; otherwise one is trained and saved there.
    """
    scored_df = _score_log_requests(Tables(spark, folder), model)
    return scored_df.selectExpr(
        *POSITION_KEYS, "NOT is_success AS is_failure", "fail_probability"
    )


def expected_request_failures(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Compare actual and predicted failures per province and day, adjusting for the mix of hours and fees."""
    tables = Tables(spark, folder)
    return failure_risk.compare_expected_failures(
        _score_log_requests(tables, model), tables.provinces()
    )


def _score_log_requests(tables: Tables, model: str | None) -> DataFrame:
    model = model or new_folder_path(tables.spark, "failure-model")
    if not failure_risk.is_model_saved(tables.spark, model):
        failure_risk.train(tables.archive_facts(REQUEST), model)
    return failure_risk.score(tables.log_facts(REQUEST), model)

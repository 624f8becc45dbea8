"""Queries that analyse order outcomes and order counts."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.order_summaries import OrderSummaries
from airtally.operators import orders, sketches
from airtally.operators.messages import NOTIFICATION
from airtally.sources.tables import Tables
from airtally.workspace import new_folder_path


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile requests with notifications to find unconfirmed, unrequested or mispriced top-ups."""
    return orders.order_reconciliation(Tables(spark, folder).all_facts())


def double_charged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that were topped up more than once, with the amount to refund."""
    return orders.double_charged_orders(Tables(spark, folder).all_facts(NOTIFICATION))


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's orders that succeeded on the first attempt, succeeded on retry, or never succeeded."""
    return orders.retry_recovery(Tables(spark, folder).archive_facts())


def linked_order_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group order IDs that are linked to the same purchase by retries and re-bookings."""
    return orders.linked_order_groups(Tables(spark, folder).archive_facts())


def approx_distinct_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct orders per province for each day and trailing week, using daily sketches in ``output``."""
    summaries = OrderSummaries(
        spark, output or new_folder_path(spark, "order-summaries")
    )
    summaries.store(Tables(spark, folder).archive_facts())
    return summaries.estimates()


def approx_frequent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter order IDs in the log, such as those from test orders and retry storms."""
    return sketches.frequent_orders(Tables(spark, folder).log_facts())

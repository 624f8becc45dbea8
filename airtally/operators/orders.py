"""Order-level aggregations. An attempt is an (order ID, full request ID) pair; retries add attempts.

Everything here uses partial aggregation before the shuffle, so a hot key, such as a test
order with a third of the traffic, costs no more than any other order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    min_by,
    struct,
    substring,
    when,
)

from airtally.functions.money import as_total, total
from airtally.operators.components import connected_components
from airtally.operators.skew import lookup_join
from airtally.workspace import materialize

ATTEMPT_KEYS = ("order_id", "request_id")


def filter_has_order_id(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null order ID."""
    return facts.filter(isnotnull("order_id"))


def order_reconciliation(facts: DataFrame) -> DataFrame:
    """Reconcile requests with notifications and assign a ``status`` to each attempt."""
    attempts = (
        filter_has_order_id(facts)
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            expr("count_if(NOT is_notification) AS request_count"),
            expr("count_if(is_notification) AS notification_count"),
            expr(
                "max(if(is_success AND NOT is_notification, fee, NULL)) AS requested_fee"
            ),
            expr("max(if(is_success AND is_notification, fee, NULL)) AS notified_fee"),
        )
    )
    requested_fee = col("requested_fee")
    notified_fee = col("notified_fee")
    status = (
        when(col("request_count") == 0, "no_request")
        .when(requested_fee.isNull() & notified_fee.isNull(), "refused")
        .when(requested_fee.isNull(), "paid_though_refused")
        .when(col("notification_count") == 0, "no_notification")
        .when(notified_fee.isNull(), "failed")
        .when(requested_fee != notified_fee, "fee_mismatch")
        .otherwise("completed")
    )
    return attempts.withColumn("status", status)


def double_charged_orders(notifications: DataFrame) -> DataFrame:
    """Return orders with multiple paid attempts and the amount charged beyond the first."""
    charges = (
        filter_has_order_id(notifications)
        .filter("is_success")
        .groupBy(*ATTEMPT_KEYS)
        .agg(F.max("fee").alias("fee"))
    )
    orders = charges.groupBy("order_id").agg(
        count("*").alias("charge_count"),
        F.min("request_id").alias("first_request_id"),
        F.max("request_id").alias("last_request_id"),
        total("fee").alias("charged_amount"),
        as_total(F.sum("fee") - min_by("fee", "request_id")).alias("excess_amount"),
    )
    return orders.filter("charge_count > 1")


def retry_recovery(facts: DataFrame) -> DataFrame:
    """Count orders paid on the first try, paid after a retry, or never paid, by day of first attempt."""
    attempts = (
        filter_has_order_id(facts)
        .groupBy(*ATTEMPT_KEYS)
        .agg(expr("bool_or(is_notification AND is_success) AS is_paid"))
    )
    orders = attempts.groupBy("order_id").agg(
        substring(F.min("request_id"), 1, 8).alias("day"),
        count("*").alias("attempts"),
        min_by("is_paid", "request_id").alias("paid_at_once"),
        bool_or("is_paid").alias("paid"),
    )
    return orders.groupBy("day").agg(
        count("*").alias("order_count"),
        F.sum("attempts").alias("attempt_count"),
        expr("count_if(paid_at_once) AS first_try_count"),
        expr("count_if(paid AND NOT paid_at_once) AS recovered_count"),
        expr("count_if(NOT paid) AS lost_count"),
    )


def order_status(facts: DataFrame) -> DataFrame:
    """Return each order's ``state``, the message that determines it, and its first and last seen times."""
    state = expr(
        "if(is_notification, if(is_success, 'completed', 'failed'), if(is_success, 'pending', 'refused'))"
    )
    messages = filter_has_order_id(facts).select(
        *ATTEMPT_KEYS,
        col("bussiness_rst").alias("result_code"),
        state.alias("state"),
        *(
            col("append_time").alias(name)
            for name in ("decided_at", "first_seen", "last_seen")
        ),
    )
    return merge_statuses(messages)


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge ``order_status`` rows into one row per order.

    Precedence goes to the latest attempt, then notifications over requests, then the latest arrival,
    then the lowest result code. The code's bytes are complemented to reverse its sort order.
    """
    precedence = struct(
        "request_id",
        col("state").isin("completed", "failed").alias("is_notification"),
        "decided_at",
        expr(
            "translate(hex(result_code), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
        ).alias("mirrored_code"),
        "result_code",
        "state",
    )
    orders = statuses.groupBy("order_id").agg(
        F.max(precedence).alias("deciding"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    status_cols = (
        f"deciding.{name}"
        for name in ("request_id", "result_code", "state", "decided_at")
    )
    return orders.select("order_id", *status_cols, "first_seen", "last_seen")


def linked_order_groups(facts: DataFrame) -> DataFrame:
    """Return orders transitively linked by shared request IDs, with metrics for their connected component."""
    attempts = materialize(filter_has_order_id(facts).select(*ATTEMPT_KEYS), "attempts")
    # Link each order to its request's minimum order ID, which connects them all without pairwise edges.
    min_order_id = F.min("order_id")
    max_order_id = F.max("order_id")
    requests = materialize(
        attempts.groupBy("request_id").agg(
            min_order_id.alias("least"),
            (min_order_id != max_order_id).alias("is_shared"),
        ),
        "requests",
    )
    shared_requests = materialize(requests.filter("is_shared"), "shared-requests")
    components = connected_components(
        lookup_join(attempts, shared_requests, ["request_id"]).select(
            "order_id", "least"
        )
    )

    attempts_per_order = requests.groupBy(col("least").alias("node")).agg(
        count("*").alias("attempts")
    )
    component_stats = (
        components.join(attempts_per_order, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("root_order_id"),
            count("*").alias("group_size"),
            F.sum("attempts").alias("attempt_count"),
        )
    )
    return (
        lookup_join(components, component_stats, ["component"])
        .drop("component")
        .withColumnRenamed("node", "order_id")
    )

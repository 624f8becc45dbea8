"""Match requests to their notifications without a many-to-many join on an attempt's duplicate messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    isnull,
    sequence,
    struct,
    when,
)

from airtally.functions.times import shift_timestamp, time_bucket_index
from airtally.operators.orders import ATTEMPT_KEYS
from airtally.operators.skew import lookup_join

MATCH_TIMEOUT = timedelta(minutes=30)


def with_matching_notification(
    requests: DataFrame, notifications: DataFrame, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Add ``notified_at`` and ``is_completed`` from each request's matching notification, or nulls if unmatched.

    The match is the earliest notification for the same attempt whose ``append_time`` is within
    ``timeout`` before or after the request's. Ties are broken in favour of a success.

    Notifications and the start times of the requests' match windows are unioned into one timeline per
    attempt, where each window start looks up the next notification. Rows are deduplicated first and
    partitioned into time slots, so an attempt with very many messages isn't sorted in one task.
    """
    window_size, slot_size = 2 * timeout, 8 * timeout
    request_events = requests.withColumn(
        "moment", shift_timestamp("append_time", -timeout)
    )
    notification_events = notifications.selectExpr(
        *ATTEMPT_KEYS, "append_time AS moment", "NOT is_success AS failed"
    )
    is_window_start = isnull("failed")

    # Replicate a notification into the previous slot if a match window starting there could include it.
    first_slot = time_bucket_index(
        when(is_window_start, col("moment")).otherwise(
            shift_timestamp("moment", -window_size)
        ),
        slot_size,
    )
    descending_window = Window.partitionBy(*ATTEMPT_KEYS, "slot").orderBy(
        desc("moment"), desc_nulls_last("failed")
    )
    next_notification = F.min(when(~is_window_start, struct("moment", "failed")))
    matches = (
        notification_events.unionByName(
            request_events.select(*ATTEMPT_KEYS, "moment"), allowMissingColumns=True
        )
        .distinct()
        .withColumn(
            "slot",
            explode(sequence(first_slot, time_bucket_index("moment", slot_size))),
        )
        .withColumn(
            "answer",
            next_notification.over(
                descending_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(
            is_window_start
            & (col("answer.moment") <= shift_timestamp("moment", window_size))
        )
        .selectExpr(
            *ATTEMPT_KEYS,
            "moment",
            "answer.moment AS notified_at",
            "NOT answer.failed AS is_completed"
        )
    )
    joined = lookup_join(request_events, matches, [*ATTEMPT_KEYS, "moment"], "left")
    return joined.select(*requests.columns, "notified_at", "is_completed")

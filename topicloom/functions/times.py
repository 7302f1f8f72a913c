"""Column expressions for UTC timestamps stored without a time zone. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOWED_LATENESS = "2 hours"


def received_day() -> Column:
    return F.col("received_at").cast("date").alias("received_day")


def truncate_to_hour(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def is_on_time(event_time_col: str) -> Column:
    """Return whether a row has a non-null event time and was received within the allowed lateness.

    Unlike a watermark, this is evaluated per row, so the result does not depend on how rows are batched.
    """
    return F.expr(
        f"coalesce(received_at - INTERVAL {ALLOWED_LATENESS} <= {event_time_col}, false)"
    )

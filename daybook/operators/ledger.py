"""Load ledger that tracks the ingestion status per user and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    date_format,
    explode,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from daybook.functions.forms import DAY_FORMAT
from daybook.layouts import REPLY_SCHEMA
from daybook.operators.validation import REJECTED_STATUSES
from daybook.windows import DateWindow

USER_DAY = ["user_id", "query_date"]


def build_user_day_grid(users: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row per user and day in the date window."""
    return users.select("user_id", explode(window.days()).alias("query_date"))


def build_daily_status(
    validated: DataFrame,
    users: DataFrame,
    window: DateWindow,
    status_column: str = "status",
) -> DataFrame:
    """Return one status row per user and day, given at most one validated reply for each.

    Days without a reply have the status ``missing``. ``expected`` is false for replies whose user
    is not in ``users``.
    """
    expected = build_user_day_grid(users, window).withColumn("expected", lit(True))
    return validated.join(expected, USER_DAY, "full").selectExpr(
        *USER_DAY,
        "coalesce(expected, false) AS expected",
        "payload_id",
        f"coalesce({status_column}, 'missing') AS status",
        "reason",
        "coalesce(n_rows, 0) AS n_rows",
    )


def is_failed_day() -> Column:
    """Return whether a ledger row is an expected day with status ``failed`` or ``missing``."""
    return expr("expected AND status IN ('failed', 'missing')")


def failed_days_text() -> Column:
    """Aggregate ledger rows into a string of sorted distinct dates, such as ``24/01/2024, ...``."""
    days = sort_array(collect_set("query_date"))
    return array_join(transform(days, lambda day: date_format(day, DAY_FORMAT)), ", ")


def prepare_for_write(validated: DataFrame, status_column: str = "status") -> DataFrame:
    """Drop ``document``; keep a reply's ``content`` only if valid and ``body`` only if rejected."""
    return validated.drop("document").withColumns(
        {
            "body": when(col(status_column).isin(REJECTED_STATUSES), col("body")),
            "content": expr("IF(reason IS NULL, content, NULL)"),
        }
    )


def rejected_replies(validated: DataFrame, status_column: str = "status") -> DataFrame:
    """Return failed and invalid replies in their raw schema, with their status and reason."""
    status = col(status_column)
    rejected = validated.filter(status.isin(REJECTED_STATUSES))
    return rejected.select(*REPLY_SCHEMA.fieldNames(), status.alias("status"), "reason")

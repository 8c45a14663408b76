"""Request audits: failed days, daily counts, gaps to backfill, and outages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from daybook.layouts import EVENT_REPORT, REPLY_ORDER, REPORTS, REQUEST_KEY
from daybook.operators.ledger import (
    build_daily_status,
    failed_days_text,
    build_user_day_grid,
)
from daybook.operators.ordered import Timeline
from daybook.operators.replies import (
    fetch_time_bucket,
    union_over_reports,
    get_latest_replies_with_status,
    get_latest_replies,
)
from daybook.operators.validation import USABLE_STATUSES, request_failed
from daybook.sources.parquet import REPLIES, USERS
from daybook.windows import (
    DEFAULT_AS_OF,
    MONTHLY_LOAD,
    ROLLING_LOAD,
    SESSIONS_LOAD,
    DateWindow,
    Load,
)

_DAY_STATUSES = ("loaded", "empty", "invalid", "failed", "missing")
_SOURCE_KEY = ["user_id", "report_id"]


def failed_event_days(replies: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """List the days whose latest reply failed or that have no reply, per events load and user."""
    load_windows = {load: load.window(as_of) for load in (ROLLING_LOAD, MONTHLY_LOAD)}
    combined_window = DateWindow(
        min(w.first for w in load_windows.values()),
        max(w.last for w in load_windows.values()),
    )
    daily_status = build_user_day_grid(users, combined_window).join(
        get_latest_replies(replies, EVENT_REPORT, combined_window),
        ["user_id", "query_date"],
        "left",
    )
    failed_jobs = [
        when(
            window.covers("query_date")
            & (coalesce(load.status_column, lit("failed")) == "failed"),
            load.name,
        )
        for load, window in load_windows.items()
    ]
    failures = daily_status.withColumn("job", explode(array(*failed_jobs))).filter(
        "job IS NOT NULL"
    )
    return failures.groupBy("job", "user_id").agg(
        count("*").alias("n_failed_days"), failed_days_text().alias("failed_days")
    )


def count_loads(replies: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Count statuses and rows per report and rolling-window day. A null date marks the total."""

    def build_load_status(load: Load) -> DataFrame:
        window = load.window(as_of)
        daily_status = build_daily_status(
            get_latest_replies(replies, load.report, window), users, window
        )
        query_date = explode(window.days()).alias("query_date")
        date_spine = replies.sparkSession.range(1, numPartitions=1).select(query_date)
        all_days = daily_status.filter("expected").unionByName(
            date_spine, allowMissingColumns=True
        )
        return all_days.withColumn("report_id", lit(load.report.report_id))

    statuses = build_load_status(SESSIONS_LOAD).unionByName(
        build_load_status(ROLLING_LOAD)
    )
    grouping_sets = [["report_id", "query_date"], ["report_id"]]
    return statuses.groupingSets(grouping_sets, "report_id", "query_date").agg(
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in _DAY_STATUSES
        ),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
    )


def uncovered_ranges(
    replies: DataFrame, users: DataFrame, window: DateWindow
) -> DataFrame:
    """Find date ranges that never received a loaded or empty reply, per user and report."""
    report_ids = explode(lit([report.report_id for report in REPORTS]))
    expected = build_user_day_grid(users, window).withColumn("report_id", report_ids)
    covered = union_over_reports(
        lambda df, report: get_latest_replies_with_status(
            df, report, USABLE_STATUSES, window
        ).select(REQUEST_KEY),
        replies,
    )
    attempts = (
        replies.filter(window.covers("query_date"))
        .groupBy(REQUEST_KEY)
        .agg(
            count("*").alias("n_attempts"), F.max("fetched_at").alias("last_attempt_at")
        )
    )
    gaps = expected.join(covered, REQUEST_KEY, "left_anti").join(
        attempts, REQUEST_KEY, "left"
    )
    row_num = row_number().over(Window.partitionBy(_SOURCE_KEY).orderBy("query_date"))
    ranges = gaps.withColumn("anchor", date_sub("query_date", row_num)).groupBy(
        *_SOURCE_KEY, "anchor"
    )
    return ranges.agg(
        F.min("query_date").alias("first_day"),
        F.max("query_date").alias("last_day"),
        count("*").alias("n_days"),
        zeroifnull(F.sum("n_attempts")).alias("n_attempts"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    ).drop("anchor")


def outages(replies: DataFrame, min_requests: int = 3) -> DataFrame:
    """Find streaks of consecutive failed requests per user and report, with recovery times."""
    requests = replies.select(
        *_SOURCE_KEY,
        *REPLY_ORDER,
        "query_date",
        "http_status",
        request_failed().alias("failed"),
    )
    timeline = Timeline(_SOURCE_KEY, REPLY_ORDER, fetch_time_bucket())
    streaks = timeline.collapse_runs(
        requests,
        lambda previous, current: previous["failed"] == current["failed"],
        sums={"n_no_reply": isnull("http_status").cast("int")},
        sets={"days": col("query_date")},
    )
    return streaks.filter(
        col("first.failed") & (col("n_rows") >= min_requests)
    ).selectExpr(
        "first.payload_id AS first_payload_id",
        *_SOURCE_KEY,
        "first.fetched_at AS started_at",
        "last.fetched_at AS last_failed_at",
        "n_rows AS n_requests",
        "n_no_reply",
        "bigint(size(days)) AS n_days",
        "next.fetched_at AS recovered_at",
    )


def failed_day_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count and list each user's failed days in the rolling and monthly events loads."""
    return failed_event_days(
        REPLIES.read(spark, data_dir), USERS.read(spark, data_dir), as_of
    )


def load_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count reply statuses and loaded rows per day of each report's window, with report totals."""
    return count_loads(
        REPLIES.read(spark, data_dir), USERS.read(spark, data_dir), as_of
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days_back: int = 33
) -> DataFrame:
    """List the date ranges to refetch because no usable reply has been received for them."""
    window = DateWindow.trailing(as_of, days_back)
    return uncovered_ranges(
        REPLIES.read(spark, data_dir), USERS.read(spark, data_dir), window
    )


def fetch_outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List report service outages, defined as three or more consecutive failed requests."""
    return outages(REPLIES.read(spark, data_dir))

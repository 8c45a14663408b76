"""Test physical plan properties that matter at scale but are not observable on small datasets."""

import re

import pytest

from daybook.audits import contents
from daybook.operators.replies import get_latest_replies
from daybook.operators.validation import session_rows
from daybook.plans.reply_ledgers import event_records_flatten
from daybook.reports import presence, queues
from daybook.sources.parquet import REPLIES
from daybook.sources.stored import sessions_table
from daybook.windows import SESSIONS_LOAD
from tests.builders import TODAY, at, session, write

# One parser for the body, plus a structure-only fallback that runs only if the first fails.
PARSERS_PER_BODY = 2


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tiny_limits(spark):
    """Return a SparkSession with low size thresholds to simulate large-scale query planning."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "32")
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    isolated_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    return isolated_spark


def test_latest_replies_plan_pushes_down_filters_and_limits_rows_before_shuffle(
    spark, sample_dir
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    replies = REPLIES.read(isolated_spark, sample_dir)
    latest_replies = get_latest_replies(
        replies, SESSIONS_LOAD.report, SESSIONS_LOAD.window(TODAY)
    )
    plan = get_executed_plan(session_rows(latest_replies))
    assert (
        "EqualTo(report_id,97)" in plan
        and "GreaterThanOrEqual(query_date,2024-01-23)" in plan
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert (plan.count("Exchange"), plan.count("parseJson")) == (1, PARSERS_PER_BODY)


@pytest.mark.parametrize(
    ("query", "n_reports"),
    [
        (event_records_flatten, 1),
        (contents.schema_drift_report, 2),
        (contents.conversion_reject_report, 2),
        (contents.late_change_profile, 2),
    ],
)
def test_optimizer_does_not_duplicate_json_parsing(spark, sample_dir, query, n_reports):
    # Use the optimized plan because the physical plan string omits aggregate result expressions.
    optimized_plan = (
        query(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert optimized_plan.count("parseJson") == n_reports * PARSERS_PER_BODY


@pytest.mark.parametrize(
    "query",
    [
        queues.queue_peak_backlog,
        presence.pickup_agent_state,
        presence.staffing_vs_demand,
    ],
)
def test_interval_reports_avoid_expensive_operators_and_prune_columns(
    spark, sample_dir, query
):
    forbidden_pattern = "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition|substatus|observacao"
    assert not re.search(forbidden_pattern, get_executed_plan(query(spark, sample_dir)))

"""Payload audits: schema drift, malformed values, and late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from daybook.functions.json_values import json_kind
from daybook.functions.text import row_digest
from daybook.layouts import REPLY_ORDER, REQUEST_KEY, Report
from daybook.operators.conversion import malformed_values
from daybook.operators.ordered import Timeline
from daybook.operators.payloads import get_payload_layout
from daybook.operators.replies import (
    get_validated_replies,
    fetch_time_bucket,
    union_over_reports,
    filter_replies,
)
from daybook.operators.validation import flatten, raw_items, validate
from daybook.sources.parquet import REPLIES


def fields_sent(replies: DataFrame) -> DataFrame:
    """Profile each report's fields in parseable replies: counts, first/last seen, JSON types."""
    return union_over_reports(_field_presence_counts, replies)


def _field_presence_counts(replies: DataFrame, report: Report) -> DataFrame:
    # Parsing a body field by field is expensive, so deduplicate the bodies first.
    distinct_bodies = (
        filter_replies(replies, report)
        .groupBy("http_status", "error", "body")
        .agg(
            count("*").alias("n"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    parseable = validate(distinct_bodies, report).filter(
        "status IN ('loaded', 'invalid')"
    )
    field_names = array_distinct(F.flatten(transform("items", map_keys)))
    # Prepend a header item with all of the reply's fields. Counting headers gives the reply
    # count per field, so every metric can be partially aggregated before the next shuffle.
    header = map_from_arrays(
        field_names, array_repeat(lit(None).cast("variant"), size(field_names))
    )
    items = parseable.withColumn("items", raw_items(report, "variant")).select(
        "n",
        "first",
        "last",
        posexplode(array_prepend("items", header)).alias("line", "item"),
    )
    field_values = items.select("*", explode("item").alias("field_name", "value"))
    kind = when(col("line") == 0, "header").otherwise(json_kind(col("value")))
    stats_by_kind = field_values.groupBy("field_name", kind.alias("kind")).agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    json_types = expr("collect_set(kind) FILTER (WHERE kind NOT IN ('header', 'null'))")
    return stats_by_kind.groupBy(
        lit(report.report_id).alias("report_id"), "field_name"
    ).agg(
        col("field_name").isin(report.field_names).alias("expected"),
        expr("sum(IF(kind = 'header', n, 0)) AS n_replies"),
        expr("sum(IF(kind = 'header', 0, n)) AS n_items"),
        expr("sum(IF(kind = 'null', n, 0)) AS n_null"),
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
        array_join(sort_array(json_types), ",").alias("json_types"),
    )


def rejected_values(replies: DataFrame) -> DataFrame:
    """Return all malformed values from replies that are otherwise valid."""
    return union_over_reports(_rejected_values, replies)


def _rejected_values(replies: DataFrame, report: Report) -> DataFrame:
    rejected = get_validated_replies(replies, report).filter("reason = 'off_form'")
    items = get_payload_layout(report).explode(rejected, ["payload_id", "report_id"])
    values = malformed_values(report, lambda field: col("item")[field.name])
    return items.select(
        "payload_id", "report_id", "pessoa", "item_index", inline(values)
    )


def changes_by_age(replies: DataFrame) -> DataFrame:
    """Diff consecutive loaded replies for the same day and aggregate the changes by age in days.

    Each reply is reduced to a map from row digest to row count to limit shuffle size.
    """
    timeline = Timeline(REQUEST_KEY, REPLY_ORDER, fetch_time_bucket())
    digest_counts = union_over_reports(_count_duplicate_rows, replies)
    pairs = timeline.with_previous(digest_counts, col("copies"), "before").filter(
        "before IS NOT NULL"
    )
    deltas = expr(
        "map_zip_with(copies, before, (_, new, old) -> nvl(new, 0) - nvl(old, 0))"
    )
    changes = pairs.withColumn("growth", map_values(deltas)).selectExpr(
        "report_id",
        "datediff(date(fetched_at), query_date) AS age_days",
        "aggregate(growth, 0, (total, n) -> total + greatest(n, 0)) AS n_added",
        "aggregate(growth, 0, (total, n) -> total + greatest(-n, 0)) AS n_removed",
        "n_rows",
    )
    return changes.groupBy("report_id", "age_days").agg(
        count("*").alias("n_pairs"),
        count_if(expr("n_added + n_removed > 0")).alias("n_changed_pairs"),
        *(F.sum(name).alias(name) for name in ("n_added", "n_removed", "n_rows")),
    )


def _count_duplicate_rows(replies: DataFrame, report: Report) -> DataFrame:
    """Compute ``n_rows`` and ``copies`` per loaded reply by run-length encoding sorted digests."""
    reply_key = [*REQUEST_KEY, *REPLY_ORDER]
    rows = flatten(get_validated_replies(replies, report), report, *reply_key)
    digests = sort_array(collect_list(row_digest(["pessoa", *report.columns]))).alias(
        "digests"
    )
    boundaries_sql = "filter(sequence(0, size(digests)), i -> NOT get(digests, i) <=> get(digests, i - 1))"
    counts_sql = """map_from_entries(transform(
        slice(borders, 1, size(borders) - 1), (start, i) -> (digests[start], borders[i + 1] - start)
    ))"""
    with_boundaries = (
        rows.groupBy(reply_key).agg(digests).withColumn("borders", expr(boundaries_sql))
    )
    return with_boundaries.selectExpr(
        *reply_key, "size(digests) AS n_rows", f"{counts_sql} AS copies"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in each report to detect new and renamed fields."""
    return fields_sent(REPLIES.read(spark, data_dir))


def conversion_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that made a day fail type conversion, so they can be fixed upstream."""
    return rejected_values(REPLIES.read(spark, data_dir))


def late_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving changes by age to check that the lookback window is long enough."""
    return changes_by_age(REPLIES.read(spark, data_dir))

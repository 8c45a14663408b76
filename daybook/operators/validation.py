"""Validate landed replies and flatten the valid ones into typed rows.

A reply is loaded in full or not at all. Both steps run per reply and require no shuffle.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from daybook.functions.json_values import JsonValue, strict_document
from daybook.functions.text import quoted
from daybook.layouts import EVENT_COLUMNS, EVENT_REPORT, SESSION_REPORT, Report
from daybook.operators.payloads import get_payload_layout

# Maps each reason for not loading a reply to the resulting status.
STATUS_BY_REASON = {
    "request_failed": "failed",
    "not_json": "failed",
    "bare_scalar": "failed",
    "no_data": "empty",
    "not_an_object": "empty",
    "wrong_shape": "failed",
    "no_items": "empty",
    "missing_field": "invalid",
    "off_form": "failed",
}
REJECTED_STATUSES = ["failed", "invalid"]
USABLE_STATUSES = ["loaded", "empty"]


def request_failed() -> Column:
    """Return whether a landed row has a transport or HTTP error, regardless of its body."""
    return expr("error IS NOT NULL OR http_status IS NULL OR http_status >= 400")


def raw_items(report: Report, value_type: str = "string") -> Column:
    """Return a validated reply's items as maps of all source fields to string or variant values."""
    data = JsonValue(col("document"))["data"]
    return get_payload_layout(report).raw_items(col("body"), data, value_type)


def validate(replies: DataFrame, report: Report) -> DataFrame:
    """Validate one report's replies, adding these columns, which are only computed if used:

    - ``status``: ``loaded``, ``empty``, ``invalid`` (a required field is missing) or ``failed``;
    - ``strict_status``: like ``status``, but non-object content counts as a failure;
    - ``reason``: a key of ``STATUS_BY_REASON``, null if loaded;
    - ``n_rows``: the number of items if loaded, else 0;
    - ``document`` and ``content``: the parsed body and its items with string values.
    """
    for columns in _validation_steps(report):
        replies = replies.withColumns(columns)
    return replies.drop("_shape_problem")


@cache
def _validation_steps(report: Report) -> list[dict[str, Column]]:
    """Build the validation expressions. Cached per report, as each call is a JVM round trip."""
    root = JsonValue(col("document"))
    payload = get_payload_layout(report)
    body = col("body")
    data = root["data"]
    shape_problem = (
        when(request_failed(), "request_failed")
        .when(isnull("document"), "not_json")
        .when(root.is_object(), payload.shape_problem(data))
        .when(root.is_list() | root.scalar_text().startswith('"'), "no_data")
        .otherwise("bare_scalar")
    )
    items = payload.items(col("content"))
    reason_expr = (
        when(isnotnull("_shape_problem"), col("_shape_problem"))
        .when(coalesce(exists(items, isnull), lit(True)), "wrong_shape")
        .when(payload.lacks_field(body, data, col("content")), "missing_field")
        .when(_any_malformed_value(items, report), "off_form")
    )
    reason = col("reason")
    status_map = create_map(
        *(lit(text) for pair in STATUS_BY_REASON.items() for text in pair)
    )
    status = coalesce(status_map[reason], lit("loaded"))
    return [
        {"document": when(~request_failed(), strict_document(body))},
        {"_shape_problem": shape_problem},
        {"content": when(isnull("_shape_problem"), payload.content(body, data))},
        # The generator blocks predicate pushdown. Without it, a filter on the status would be
        # pushed down to the scan and reparse the body for each of its conditions.
        {"reason": explode(array(reason_expr))},
        {
            "status": status,
            "strict_status": when(reason == "not_an_object", "failed").otherwise(
                status
            ),
            "n_rows": when(reason.isNull(), size(items)).otherwise(0).cast("bigint"),
        },
    ]


def _any_malformed_value(items: Column, report: Report) -> Column:
    def has_malformed_value(item: Column) -> Column:
        return reduce(
            or_, (~f.form.accepts(item[f.name]) for f in report.converted_fields)
        )

    return exists(items, has_malformed_value)


def flatten(validated: DataFrame, report: Report, *keep_cols: str) -> DataFrame:
    """Explode loaded replies into one row per item.

    Returns ``keep_cols``, ``pessoa``, ``item_index``, ``item`` and the report's typed columns.
    """
    items = get_payload_layout(report).explode(
        validated.filter("reason IS NULL"), list(keep_cols)
    )
    return items.select("*", *_typed_columns(report))


@cache
def _typed_columns(report: Report) -> list[Column]:
    columns = []
    for field in report.fields:
        raw_value = expr(f"item.{quoted(field.name)}")
        columns.append(
            (field.form.convert(raw_value) if field.form else raw_value).alias(
                field.column
            )
        )
    return columns


def session_records(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten loaded replies into ``keep_cols``, ``item_index`` and the sessions table columns."""
    return flatten(validated, SESSION_REPORT, *keep_cols).drop("pessoa", "item")


def session_rows(validated: DataFrame) -> DataFrame:
    """Flatten loaded replies into rows matching the sessions table schema."""
    return session_records(validated).drop("item_index")


def event_rows(validated: DataFrame) -> DataFrame:
    """Flatten loaded replies into events table rows, including person, query date and user."""
    events = flatten(validated, EVENT_REPORT, "user_id", "query_date")
    return events.withColumnRenamed("query_date", "data_consulta").select(EVENT_COLUMNS)

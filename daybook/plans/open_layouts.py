"""Load events using the fields present in each reply instead of the seven declared columns."""

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, map_filter, map_keys

from daybook.layouts import EVENT_COLUMNS
from daybook.operators.open_fields import (
    EVENT_FIELDS,
    OPEN_EVENT_REPORT,
    positional_mismatch_reason,
    positional_rows,
    with_columns_seen,
)
from daybook.operators.replace import by_position
from daybook.operators.replies import get_latest_replies_with_status, get_latest_replies
from daybook.operators.validation import flatten
from daybook.sources.parquet import REPLIES
from daybook.sources.stored import StoredTable, events_table
from daybook.sources.workspace import Run
from daybook.windows import DEFAULT_AS_OF, ROLLING_LOAD, DateWindow


def append_events_by_position(
    replies: DataFrame, target: StoredTable, window: DateWindow, run: Run
) -> None:
    """Append the window's events by column position, like an ``INSERT`` without a column list.

    If a reply's fields are in a different order, its values are written to the wrong columns. A
    reply that is incompatible with the schema is rejected entirely and recorded, with its columns,
    in the run's ``rejected`` output.
    """
    run.pin(f"the append of {window}")
    if target.counts_of("append_by_position", run) is not None:
        return
    inferred = with_columns_seen(get_latest_replies(replies, OPEN_EVENT_REPORT, window))
    validated = run.save(
        "inferred", inferred.withColumn("reason", positional_mismatch_reason())
    )
    run.save("rejected", validated.filter("reason IS NOT NULL").drop("content"))
    rows = positional_rows(validated.filter("reason IS NULL"))
    pending_write = target.append(by_position(rows, target.schema))
    if pending_write.written:
        pending_write.publish("append_by_position", run)


def write_events_with_schema_evolution(replies: DataFrame, run: Run) -> DataFrame:
    """Write the events for all dates to ``events``, adding a string column for each extra field.

    Spark column names are case-insensitive but the service's field names are not, so each added
    column is suffixed with a hash of the exact field name. That name is also stored in the
    ``field_name`` metadata. A column name depends only on its own field, so it stays stable when
    new fields appear.
    """
    latest_replies = get_latest_replies_with_status(replies, OPEN_EVENT_REPORT)
    events = flatten(
        latest_replies, OPEN_EVENT_REPORT, "user_id", "query_date"
    ).withColumnsRenamed({"item_index": "event_index", "query_date": "data_consulta"})
    extra_fields = map_filter("item", lambda name, _: ~name.isin(EVENT_FIELDS)).alias(
        "further"
    )
    events = run.save(
        "narrow_events", events.select(*EVENT_COLUMNS, "event_index", extra_fields)
    )

    field_names = events.select(explode(map_keys("further")).alias("name")).distinct()
    columns = {name: _column_name(name) for (name,) in sorted(field_names.collect())}
    extras = col("further")
    added = (
        extras[name].alias(columns[name], metadata={"field_name": name})
        for name in columns
    )
    wide_events = events.select(*EVENT_COLUMNS, "event_index", *added)
    table = run.save("events", wide_events)
    run.report("events_schema_evolution", added_columns=columns)
    return table


def _column_name(field_name: str) -> str:
    sanitized = re.sub(r"\W+", "_", field_name.lower())
    return f"{sanitized}_{hashlib.sha256(field_name.encode()).hexdigest()[:12]}"


def unpivot_extra_columns(wide_events: DataFrame) -> DataFrame:
    """Unpivot the columns added by schema evolution into one row per non-null value."""
    added = [column for column in wide_events.schema if "field_name" in column.metadata]
    pairs = [
        expr for c in added for expr in (lit(c.metadata["field_name"]), col(c.name))
    ]
    fields = create_map(*pairs).cast("map<string, string>")
    entry = explode(fields).alias("field_name", "field_value")
    unpivoted = wide_events.select(
        "user_id", "data_consulta", "pessoa", "event_index", entry
    )
    return unpivoted.filter("field_value IS NOT NULL")


def events_positional_append(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Append the last seven days to an empty events table by column position and return it."""
    run = Run.fresh(spark, "append-by-position")
    target = events_table(spark, run.path("events"))
    window = ROLLING_LOAD.window(as_of)
    append_events_by_position(REPLIES.read(spark, data_dir), target, window, run)
    return target.read()


def events_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with schema evolution and return the values of the added columns."""
    run = Run.fresh(spark, "widen-events")
    return unpivot_extra_columns(
        write_events_with_schema_evolution(REPLIES.read(spark, data_dir), run)
    )

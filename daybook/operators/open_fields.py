"""Parse events with a dynamic schema: all fields in source order, not just the seven declared."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    element_at,
    exists,
    flatten,
    get,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    transform_values,
    when,
)

from daybook.layouts import EVENT_REPORT, PERSON_FIELD, REQUEST_DAY_FIELD
from daybook.operators.payloads import get_payload_layout

# Replies validated against this report store each event as a map of all its fields.
OPEN_EVENT_REPORT = replace(EVENT_REPORT, keeps_other_fields=True)

# The fields of the events table, in column order.
EVENT_FIELDS = [*EVENT_REPORT.field_names, PERSON_FIELD, REQUEST_DAY_FIELD]

_PAYLOAD = get_payload_layout(OPEN_EVENT_REPORT)


def with_columns_seen(validated: DataFrame) -> DataFrame:
    """Return valid replies with ``content`` and ``columns``, the field names in first-seen order.

    The person and request day fields are appended to each event's fields unless already present.
    """
    extra_fields = lit([PERSON_FIELD, REQUEST_DAY_FIELD])
    events = _PAYLOAD.items(col("content"))
    names = flatten(
        transform(events, lambda event: concat(map_keys(event), extra_fields))
    )
    return validated.filter("reason IS NULL").select(
        "payload_id",
        "user_id",
        "query_date",
        "content",
        array_distinct(names).alias("columns"),
    )


def positional_mismatch_reason() -> Column:
    """Return why a reply's ``columns`` don't match the events schema by position, else null."""

    def has_malformed_event(person: Column, events: Column) -> Column:
        def is_malformed(event: Column) -> Column:
            checks = [
                field.form.accepts(_value_at(position, person, event))
                for position, field in enumerate(EVENT_REPORT.fields)
                if field.form
            ]
            return array_contains(array(*checks), False)

        return exists(events, is_malformed)

    malformed_by_person = map_values(transform_values("content", has_malformed_event))
    return (
        when(size("columns") != len(EVENT_FIELDS), "wrong_width")
        .when(element_at("columns", -1) != REQUEST_DAY_FIELD, "request_day_misplaced")
        .when(array_contains(malformed_by_person, True), "off_form")
    )


def positional_rows(compatible_replies: DataFrame) -> DataFrame:
    """Explode compatible replies into events, converted to the events schema by position."""
    events = _PAYLOAD.explode(compatible_replies, ["columns", "query_date", "user_id"])
    formats = [*(field.form for field in EVENT_REPORT.fields), None]
    raw_values = [_value_at(i, col("pessoa"), col("item")) for i in range(len(formats))]
    values = [fmt.convert(raw) if fmt else raw for fmt, raw in zip(formats, raw_values)]
    return events.select(*values, "query_date", "user_id")


def _value_at(position: int, person: Column, event: Column) -> Column:
    name = get("columns", position)
    return when(name == PERSON_FIELD, person).otherwise(event[name])

"""Payload layouts of the two reports, and item extraction for each.

Each body is parsed twice. The variant parse is strict and preserves value types, so it is used to
check the envelope's structure. ``from_json``, which is faster and preserves field order, then
extracts the items; if an item isn't an object, it returns null for that item or for all of them.
Numeric literals keep their original text in both reports, at any nesting level.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    exists,
    explode_outer,
    flatten,
    forall,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from daybook.functions.json_values import (
    JsonValue,
    protect_numbers,
    read_json,
    restore_numbers,
)
from daybook.functions.text import quoted
from daybook.layouts import EVENT_REPORT, SESSION_REPORT, Report

# Scalar ``data`` values that the service returns for an empty result, as normalised JSON.
_EMPTY_DATA_LITERALS = ["null", '""', "0", "0.0", "-0.0", "false"]


class Payload(ABC):
    """Base class for parsing the report-specific ``data`` field of a reply."""

    def __init__(self, report: Report):
        self.report = report

    @abstractmethod
    def shape_problem(self, data: JsonValue) -> Column:
        """Return the reason the reply has no loadable items, or null if it has some."""

    @abstractmethod
    def content(self, body: Column, data: JsonValue) -> Column:
        """Parse the report's fields as nested strings. Assumes the reply has a valid shape."""

    @abstractmethod
    def items(self, content: Column) -> Column:
        """Return all items in the content as a single array."""

    @abstractmethod
    def raw_items(
        self, body: Column, data: JsonValue, value_type: str = "string"
    ) -> Column:
        """Return all items as maps, for inspecting field names and types. Reparses the body."""

    def lacks_field(self, body: Column, data: JsonValue, content: Column) -> Column:
        """Return whether a required field is missing from every item."""
        return lit(False)

    @abstractmethod
    def explode(self, replies: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Explode ``content`` into rows of ``keep_cols``, ``pessoa``, ``item_index`` and ``item``.

        Implementations start with an outer generator. With an inner one, Spark would infer a filter
        on ``content`` and push it down to the scan, parsing every body again.
        """

    def _as_written(self, item: Column) -> Column:
        """Restore the original numeric literals in an item parsed after ``protect_numbers``."""
        if self.report.keeps_other_fields:
            return transform_values(item, lambda _, value: restore_numbers(value))
        values = (
            restore_numbers(item[name]).alias(name) for name in self.report.field_names
        )
        return when(item.isNotNull(), struct(*values))

    def _struct_of(self, value_type: str) -> str:
        fields_ddl = ", ".join(
            f"{quoted(name)}: {value_type}" for name in self.report.field_names
        )
        return f"struct<{fields_ddl}>"


class TablePayload(Payload):
    """Payload where ``data[0]`` is an array of records or an object of equal-length arrays."""

    def shape_problem(self, data: JsonValue) -> Column:
        table = data[0]
        lengths = array_distinct(table.member_lengths())
        columnar_problem = when(
            exists(lengths, isnull) | (array_size(lengths) > 1), "wrong_shape"
        ).when(zeroifnull(get(lengths, 0)) == 0, "no_items")
        return (
            when(table.is_list(), when(table.length() == 0, "no_items"))
            .when(table.is_object(), columnar_problem)
            .when(
                (data.length() == 0) | (array_size(data.member_lengths()) == 0),
                "no_data",
            )
            .when(data.scalar_text().isin(_EMPTY_DATA_LITERALS), "no_data")
            .when(data.is_list() & (table.scalar_text() == "null"), "no_items")
            .otherwise("wrong_shape")
        )

    def lacks_field(self, body: Column, data: JsonValue, content: Column) -> Column:
        required = self.report.field_names
        columns = array(*(content[name] for name in required))
        # Only an all-null field can be missing, so this check usually avoids reparsing the body.
        any_all_null = exists(columns, lambda values: forall(values, isnull))
        present_fields = flatten(transform(self.raw_items(body, data), map_keys))
        return any_all_null & (
            array_size(array_except(lit(required), present_fields)) > 0
        )

    def content(self, body: Column, data: JsonValue) -> Column:
        def zip_columns(column_arrays: Column) -> Column:
            arrays = (
                coalesce(column_arrays[name], array())
                for name in self.report.field_names
            )
            return arrays_zip(*arrays)

        body = protect_numbers(body)
        records_type = f"array<{self._struct_of('string')}>"
        column_arrays = _first_element(body, data, self._struct_of("array<string>"))
        records = when(
            data[0].is_list(), _first_element(body, data, records_type)
        ).otherwise(_evaluate_once(column_arrays, zip_columns).cast(records_type))
        return transform(records, self._as_written)

    def items(self, content: Column) -> Column:
        return content

    def raw_items(
        self, body: Column, data: JsonValue, value_type: str = "string"
    ) -> Column:
        def transpose_columns(column_arrays: Column) -> Column:
            return transform(
                get(map_values(column_arrays), 0),
                lambda _, i: transform_values(
                    column_arrays, lambda _, values: get(values, i)
                ),
            )

        records = _first_element(body, data, f"array<map<string, {value_type}>>")
        column_arrays = _first_element(body, data, f"map<string, array<{value_type}>>")
        return when(data[0].is_list(), records).otherwise(
            _evaluate_once(column_arrays, transpose_columns)
        )

    def explode(self, replies: DataFrame, keep_cols: list[str]) -> DataFrame:
        null_person = lit(None).cast("string").alias("pessoa")
        records = posexplode_outer("content").alias("item_index", "item")
        return replies.select(*keep_cols, null_person, records)


class PersonPayload(Payload):
    """Payload where ``data``, or its first element, maps each person to an array of events."""

    def shape_problem(self, data: JsonValue) -> Column:
        lengths = coalesce(data.member_lengths(), data[0].member_lengths())
        return (
            when(~data.is_object() & (zeroifnull(data.length()) == 0), "no_data")
            .when(~data.is_object() & ~data[0].is_object(), "not_an_object")
            .when(exists(lengths, isnull), "wrong_shape")
            .when(forall(lengths, lambda length: length == 0), "no_items")
        )

    def content(self, body: Column, data: JsonValue) -> Column:
        keep_extra_fields = self.report.keeps_other_fields
        event_type = (
            "map<string, string>" if keep_extra_fields else self._struct_of("string")
        )
        events_by_person = self._by_person(protect_numbers(body), data, event_type)
        return transform_values(
            events_by_person, lambda _, events: transform(events, self._as_written)
        )

    def items(self, content: Column) -> Column:
        return flatten(map_values(content))

    def raw_items(
        self, body: Column, data: JsonValue, value_type: str = "string"
    ) -> Column:
        return self.items(self._by_person(body, data, f"map<string, {value_type}>"))

    def explode(self, replies: DataFrame, keep_cols: list[str]) -> DataFrame:
        persons = replies.select(
            *keep_cols, explode_outer("content").alias("pessoa", "events")
        )
        return persons.select(
            *keep_cols, "pessoa", posexplode("events").alias("item_index", "item")
        )

    @staticmethod
    def _by_person(body: Column, data: JsonValue, event_type: str) -> Column:
        map_type = f"map<string, array<{event_type}>>"
        unwrapped = read_json(body, f"data {map_type}")["data"]
        return when(data.is_object(), unwrapped).otherwise(
            _first_element(body, data, map_type)
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _first_element(body: Column, data: JsonValue, data_type: str) -> Column:
    """Parse ``data[0]`` of a body. Later elements may have any shape, so they are dropped first."""
    single_element = get(read_json(body, f"data array<{data_type}>")["data"], 0)
    first_element = read_json(
        get(read_json(body, "data array<string>")["data"], 0), data_type
    )
    return when(data.length() == 1, single_element).otherwise(first_element)


def get_payload_layout(report: Report) -> Payload:
    payload_classes = {
        SESSION_REPORT.report_id: TablePayload,
        EVENT_REPORT.report_id: PersonPayload,
    }
    return payload_classes[report.report_id](report)

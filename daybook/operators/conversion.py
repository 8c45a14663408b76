"""Convert flat rows of strings to a report's column types."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    lit,
    struct,
    when,
)

from daybook.layouts import Field, Report


def malformed_values(
    report: Report, get_raw_value: Callable[[Field], Column]
) -> Column:
    """Return an array of malformed values, as structs of ``field_name`` and ``raw_value``."""

    def validate_field(field: Field) -> Column:
        raw_value = get_raw_value(field)
        error = struct(
            lit(field.name).alias("field_name"), raw_value.alias("raw_value")
        )
        return when(~field.form.accepts(raw_value), error)

    return array_compact(array(*map(validate_field, report.converted_fields)))


def find_invalid_batches(
    df: DataFrame, report: Report, batch_keys: list[str]
) -> DataFrame:
    """Return the batches that contain malformed values, with one example as the ``reason``."""
    errors = [
        when(
            ~field.form.accepts(col(field.column)),
            format_string(f"{field.column} is off its form: '%s'", field.column),
        )
        for field in report.converted_fields
    ]
    invalid_rows = df.withColumn("reason", coalesce(*errors)).filter(
        "reason IS NOT NULL"
    )
    return invalid_rows.groupBy(*batch_keys).agg(F.min("reason").alias("reason"))


def convert_columns(df: DataFrame, report: Report) -> DataFrame:
    """Parse the report's string columns into their declared types. Malformed values become null."""
    return df.withColumns(
        {
            field.column: field.form.parse(col(field.column))
            for field in report.converted_fields
        }
    )

"""Helpers for comparing query results against their reference SQL."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook import plain_sql
from daybook.sources.parquet import INPUT_TABLES


class DuckDBReference:
    """Runs reference SQL in DuckDB on a data directory, caching results for dependent queries."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for table in INPUT_TABLES:
            self.connection.read_parquet(table.path(data_dir)).create_view(table.name)

    def result_of(self, query_name: str) -> duckdb.DuckDBPyRelation:
        for table_name, sql in plain_sql.resolve_dependencies(query_name).items():
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS (\n{sql})"
            )
        return self.connection.table(query_name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: duckdb.DuckDBPyRelation
) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.columns
    columns = (column.to_pylist() for column in table.columns)
    actual_counts = _normalized_row_counts(zip(*columns))
    expected_counts = _normalized_row_counts(expected.fetchall())
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def _normalized_row_counts(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )

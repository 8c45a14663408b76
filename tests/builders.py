"""Test data builders. All names and values are synthetic."""

import itertools
import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.layouts import EVENT_REPORT, SESSION_REPORT

TODAY = date(2024, 1, 30)

_payload_ids = itertools.count(1)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def at(day_of_month: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour, minute, second)


def session(protocolo: str | None, fila: str | None = "1", **overrides) -> dict:
    return {"protocolo": protocolo, "fila": fila, **overrides}


def event(event_time: datetime | None, request_date: date, **overrides) -> dict:
    return {
        "data_hora": event_time,
        "pessoa": "ana",
        "data_consulta": request_date,
        "user_id": 1,
        **overrides,
    }


def session_item(protocolo: str | None, fila: object = "1", **by_column) -> dict:
    """Build a session record in the API's format, with all 30 fields."""
    values = session(protocolo, fila, **by_column)
    return {field.name: values.get(field.column) for field in SESSION_REPORT.fields}


def event_item(event_time: str | None, **by_column) -> dict:
    """Build an event record in the API's format, with all seven fields."""
    values = {"data_hora": event_time, **by_column}
    return {field.name: values.get(field.column) for field in EVENT_REPORT.fields}


def reply(report_id: int, request_date: date, body: str | None, **overrides) -> dict:
    return {
        "payload_id": next(_payload_ids),
        "user_id": 1,
        "report_id": report_id,
        "query_date": request_date,
        "fetched_at": at(30, 6),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def sessions_reply(request_date: date, *records: dict, **overrides) -> dict:
    return reply(97, request_date, json.dumps({"data": [records]}), **overrides)


def events_reply(request_date: date, *events: dict, **overrides) -> dict:
    return reply(1, request_date, json.dumps({"data": [{"ana": events}]}), **overrides)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by scalar if one column is given."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(columns) == 1 else tuple(row) for row in selected_df.collect()
    )


def read_run_output(run, name: str) -> DataFrame:
    """Read the named Parquet output of a run."""
    return run.spark.read.parquet(run.path(name))

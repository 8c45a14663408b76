"""Command-line options and accessors for the tables and connections they specify."""

import os
from argparse import Namespace
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.cli.reports import REPORT_BUILDERS
from daybook.layouts import (
    EVENT_SCHEMA,
    INTAKE_SCHEMA,
    REPLY_SCHEMA,
    SESSION_SCHEMA,
    USER_SCHEMA,
)
from daybook.plans.daily import Fetcher
from daybook.plans.scheduled import JOBS
from daybook.sources import files
from daybook.sources.landing import read_landing
from daybook.sources.parquet import DEFAULT_BATCH_BYTES, stream_parquet
from daybook.sources.service import ReportService
from daybook.sources.stored import StoredTable, events_table, sessions_table
from daybook.sources.warehouse import WarehouseTable
from daybook.sources.workspace import Run
from daybook.windows import DateWindow

# Read secrets from the environment to keep them out of process lists and shell history.
TOKEN_VARIABLE = "DAYBOOK_TOKEN"
LOGIN_VARIABLES = {"user": "DAYBOOK_DB_USER", "password": "DAYBOOK_DB_PASSWORD"}

INPUT_SCHEMAS = {
    "replies": REPLY_SCHEMA,
    "users": USER_SCHEMA,
    "sessions": SESSION_SCHEMA,
    "staged": SESSION_SCHEMA,
    "events": EVENT_SCHEMA,
    "intake": INTAKE_SCHEMA,
}

OPTIONS = {
    "as_of": {"type": date.fromisoformat, "help": "the date that counts as today"},
    "first": {"type": date.fromisoformat, "help": "the window's first day"},
    "last": {"type": date.fromisoformat, "help": "the window's last day"},
    "job": {"choices": JOBS},
    "jobs": {"nargs": "+", "choices": JOBS},
    "run_dir": {
        "help": "a new folder for this run's output; name it again to restart the run"
    },
    "replies": {"help": "the folder of landed replies"},
    "users": {"help": "the table of logins under which reports are requested"},
    "staging": {"help": "the staging table; by default one in the run's folder"},
    "staged": {"help": "a table of sessions to merge or transfer"},
    "intake": {"help": "a table of flat events whose values are still text"},
    "sessions": {"help": "the sessions table"},
    "events": {"help": "the person-events table"},
    "summary": {"help": "a daily queue summary to keep in step"},
    "output": {"help": "the table or folder to write"},
    "sessions_from": {"help": "Parquet data that a new sessions table starts from"},
    "events_from": {"help": "Parquet data that a new events table starts from"},
    "keep_failed_days": {
        "action": "store_true",
        "help": "keep the old events of failed days",
    },
    "ignore_case": {"action": "store_true", "help": "ignore case and trailing spaces"},
    "null_keys_match": {
        "action": "store_true",
        "help": "let a null key match a null key",
    },
    "url": {"help": "the address of the service or database"},
    "table": {"help": "the table's name in the database"},
    "staging_table": {"help": "a table of the same layout that the job may empty"},
    "fetched_at": {
        "type": datetime.fromisoformat,
        "help": "name it again to restart the fetch",
    },
    "timeout": {
        "type": float,
        "default": ReportService.timeout_s,
        "help": "seconds per request",
    },
    "max_connections": {"type": int, "default": WarehouseTable.max_connections},
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "batch_bytes": {
        "type": int,
        "default": DEFAULT_BATCH_BYTES,
        "help": "file bytes per batch",
    },
    "retries": {
        "type": int,
        "default": 2,
        "help": "how often to ask for a failed day at most",
    },
    "pause": {
        "type": float,
        "default": 0.0,
        "help": "seconds to wait before each retry",
    },
    "name": {
        "choices": REPORT_BUILDERS,
        "metavar": "REPORT",
        "help": ", ".join(REPORT_BUILDERS),
    },
}


class UsageError(Exception):
    """Raised when a conditionally required option or setting is missing or invalid."""


def option_to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


@dataclass(frozen=True)
class Options:
    """Parsed command-line options."""

    spark: SparkSession
    args: Namespace

    def get(self, option: str) -> Any:
        return getattr(self.args, option, None)

    def __getitem__(self, option: str) -> Any:
        if (value := self.get(option)) is None:
            raise UsageError(f"this needs {option_to_flag(option)}")
        return value

    @property
    def run(self) -> Run:
        return Run(self.spark, self["run_dir"])

    @property
    def window(self) -> DateWindow:
        return DateWindow(self["first"], self["last"])

    @property
    def as_of(self) -> date:
        return self["as_of"]

    @property
    def users(self) -> DataFrame | None:
        return self.read("users") if self.get("users") else None

    def read(self, name: str) -> DataFrame:
        """Read the named input from a stored table or plain Parquet."""
        if name == "replies" and files.exists(self.spark, self[name]):
            return read_landing(self.spark, self[name])
        return StoredTable(
            self.spark, self[name], INPUT_SCHEMAS[name], initial=self[name]
        ).read()

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(
            self.spark, INPUT_SCHEMAS[name], self[name], self["batch_bytes"]
        )

    def sessions_table(self) -> StoredTable:
        return sessions_table(self.spark, self["sessions"], self.get("sessions_from"))

    def events_table(self) -> StoredTable:
        return events_table(self.spark, self["events"], self.get("events_from"))

    def service(self) -> ReportService:
        if not (token := os.environ.get(TOKEN_VARIABLE)):
            raise UsageError(f"set {TOKEN_VARIABLE} to the service's Basic token")
        return ReportService(
            self["url"], token, self["timeout"], self["max_connections"]
        )

    def fetcher(self) -> Fetcher:
        return Fetcher(self.service(), self["replies"], self["fetched_at"])

    def warehouse_table(self, option: str = "table") -> WarehouseTable:
        credentials = {
            key: os.getenv(env_var)
            for key, env_var in LOGIN_VARIABLES.items()
            if os.getenv(env_var)
        }
        return WarehouseTable(
            self.spark, self["url"], self[option], credentials, self["max_connections"]
        )

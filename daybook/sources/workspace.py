"""Working directories on shared storage for intermediate results and per-run output."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import files
from daybook.sources.parquet import read_parquet

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/daybook/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, **parquet_options: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to shared storage, where it survives executor loss.

    Unlike ``checkpoint()``, this also gives the planner accurate size statistics. A checkpoint
    inherits its plan's estimate, which an iterative job squares each pass until planning stalls.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.options(**parquet_options).parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


@dataclass(frozen=True)
class Run:
    """A job run, identified by the directory that holds its ledger, quarantine and other output.

    Restarting a job with the same directory resumes the run and skips completed steps.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Run:
        return cls(spark, new_folder(spark, prefix))

    @cached_property
    def run_id(self) -> str:
        """The persisted run ID. It survives restarts but changes if the directory is recreated."""
        return self.remember("_run", lambda: {"id": uuid.uuid4().hex})["id"]

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def part(self, name: str) -> Run:
        """Return a nested run, such as one job in a pipeline or one micro-batch of a stream."""
        return Run(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step's output, unless this run has already saved it, and read it back.

        Only the step's own incomplete output is ever overwritten.
        """
        path = self.path(name)
        if not self._claim(name):
            raise FileExistsError(
                f"{path} wasn't written by this run; give the run a new folder"
            )
        if not self.has_saved(name):
            df.write.mode("overwrite").parquet(path)
        return read_parquet(self.spark, df.schema, path)

    def has_saved(self, name: str) -> bool:
        """Return whether this run has finished writing the step's output."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS")) and self._claim(
            name
        )

    def _claim(self, name: str) -> bool:
        """Return whether this run owns the step's directory, i.e. it was absent on first check."""
        is_available = not files.exists(self.spark, self.path(name))
        return self.remember(f"_steps/{name}", lambda: {"own": is_available})["own"]

    def remember(
        self, name: str, compute: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return a small result cached as JSON for this run, calling ``compute`` if missing."""
        path = self.path(f"{name}.json")
        if not files.exists(self.spark, path):
            files.create_json(self.spark, path, compute())
        return files.read_json(self.spark, path)

    def pin(self, settings: str) -> None:
        """Record the settings and reject changes on restart, to keep step outputs consistent."""
        original = self.remember("_settings", lambda: {"settings": settings})[
            "settings"
        ]
        if original != settings:
            raise ValueError(
                f"{self.folder} belongs to a run for {original}, not for {settings}"
            )

    def report(self, job: str, **metrics: object) -> None:
        """Log the run's metrics and save them to ``report.json``."""
        log.info("%s: %s", job, metrics)
        self.remember("report", lambda: {"job": job, **metrics})

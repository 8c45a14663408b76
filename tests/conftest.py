import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from daybook.session import build_session
from daybook.sources.stored import StagedChange
from daybook.sources.workspace import Run
from tests.odd_tables import write_edge_case_tables

ROOT = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use different daylight-saving time zones for Spark and the JVM to expose timestamp shifts, and
    # an ASCII default charset to expose encoding bugs with accented characters.
    jvm_options = (
        "-Duser.timezone=America/Sao_Paulo -Dfile.encoding=US-ASCII -XX:+UseParallelGC"
    )
    session = build_session(
        "daybook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.executorEnv.PYTHONPATH": str(ROOT),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(spark, str(tmp_path / "run"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that simulates a crash just before the named job publishes."""

    @contextmanager
    def inject_crash(failing_job: str):
        original_publish = StagedChange.publish

        def publish_or_crash(staged_change, job, *args):
            if job == failing_job:
                raise SimulatedCrash("killed for the test")
            original_publish(staged_change, job, *args)

        with monkeypatch.context() as patch:
            patch.setattr(StagedChange, "publish", publish_or_crash)
            yield

    return inject_crash

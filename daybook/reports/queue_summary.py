"""Incrementally maintain a materialized daily summary of the sessions table per queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import StructType

from daybook.functions.sessions import session_date
from daybook.layouts import SESSION_KEY
from daybook.operators.merge import Upsert
from daybook.sources.parquet import SESSIONS, STAGING
from daybook.sources.stored import StoredTable
from daybook.sources.workspace import Run

_GROUP_KEYS = ["fila", "session_date"]
_SUMMARY_COLUMNS = """fila string, session_date date, n_sessions bigint, n_open bigint,
                      n_rated bigint, rating_sum decimal(20,2), n_messages bigint"""

# One session's contribution to each measure. All are additive, so a session can be retracted.
_MEASURE_EXPRESSIONS = {
    "n_sessions": "1",
    "n_open": "int(fim_atendimento IS NULL)",
    "n_rated": "int(nota IS NOT NULL)",
    "rating_sum": "coalesce(nota, 0)",
    "n_messages": "coalesce(total_de_mensagens, 0)",
}


def summarize_queues(sessions: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate sessions by queue and date, weighting each by the SQL expression ``weight``."""
    sums = [
        F.expr(f"sum({weight} * {expr}) AS {name}")
        for name, expr in _MEASURE_EXPRESSIONS.items()
    ]
    return _with_stored_types(sessions.groupBy("fila", session_date()).agg(*sums))


def update_summary(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``Upsert.changes`` to a summary and flag modified rows as ``changed``.

    An update subtracts the before image from its group and adds the after image to its own group.
    """
    row_images = changes.filter("action IN ('insert', 'update')").selectExpr(
        "stack(2, before, -1, struct(* EXCEPT (action, before)), 1) AS (session, weight)"
    )
    weighted = row_images.filter("session IS NOT NULL").select("session.*", "weight")
    deltas = summarize_queues(weighted, "weight").withColumn(
        "changed", F.expr(" OR ".join(f"{name} != 0" for name in _MEASURE_EXPRESSIONS))
    )
    combined = summary.withColumn("changed", lit(False)).unionByName(deltas)
    totals = combined.groupBy(_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_EXPRESSIONS),
        bool_or("changed").alias("changed"),
    )
    return _with_stored_types(totals.filter("n_sessions > 0"))


def _with_stored_types(summary: DataFrame) -> DataFrame:
    return summary.withColumn("rating_sum", col("rating_sum").cast("decimal(20,2)"))


def summary_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, StructType.fromDDL(_SUMMARY_COLUMNS))


def update_summary_for_merge(
    summary: StoredTable,
    sessions: DataFrame,
    staged: DataFrame,
    upsert: Upsert,
    run: Run,
) -> DataFrame:
    """Update the summary table for a pending merge and return its rows.

    If the summary doesn't exist yet, it is first built from ``sessions``.
    """
    if not summary.folders():
        summary.replace(summarize_queues(sessions)).publish("build_summary", run)
    changes = upsert.changes(upsert.matching(sessions, staged), staged)
    updated = run.save("summary", update_summary(summary.read(), changes))
    if summary.counts_of("follow_merge", run) is None:
        summary.replace(updated).publish("follow_merge", run)
    return updated


def queue_summary_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the queue summary, then incrementally apply the changes from the staging merge."""
    run = Run.fresh(spark, "queue-summary")
    summary = summary_table(spark, run.path("queue_summary"))
    sessions = SESSIONS.read(spark, data_dir)
    staged = STAGING.read(spark, data_dir)
    return update_summary_for_merge(summary, sessions, staged, Upsert(SESSION_KEY), run)

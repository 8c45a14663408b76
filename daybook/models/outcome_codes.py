"""Suggest outcome codes for sessions that agents left uncoded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, to_date

from daybook.functions.sessions import PICKED_UP_AT
from daybook.functions.text import label_or_none
from daybook.layouts import SESSION_KEY
from daybook.operators.keyed import lookup_join
from daybook.sources.parquet import SESSIONS
from daybook.sources.workspace import materialize

# A (queue, entry point) pair needs about this many coded sessions to outweigh the queue prior.
_PRIOR_WEIGHT = 10


def suggest_outcomes(sessions: DataFrame, as_of: date) -> DataFrame:
    """Train on coded sessions picked up before ``as_of`` and suggest codes from that date on.

    The code depends mostly on the queue and entry point. Its probability is its relative frequency
    for that pair, smoothed towards its frequency in the queue. Unseen entry points back off to the
    queue, and unseen queues to the global distribution. The model is a table of counts, so it
    scales to any number of codes and queues.
    """
    handled = sessions.filter(isnotnull(PICKED_UP_AT)).select(
        *SESSION_KEY,
        col(PICKED_UP_AT).alias("picked_up_at"),
        "tabulacao",
        label_or_none("entrada").alias("entry_point"),
    )
    is_past = to_date("picked_up_at") < lit(as_of)
    keys = ["fila", "entry_point"]
    train_df = handled.filter(is_past & isnotnull("tabulacao"))
    counts = materialize(train_df.groupBy(*keys, "tabulacao").count(), "outcome-counts")

    def select_top_code(weight_sql: str, total_sql: str) -> Column:
        top_sql = f"max(struct({weight_sql} AS weight, tabulacao))"
        confidence_sql = f"{top_sql}.weight / ({total_sql})"
        return expr(
            f"struct({top_sql}.tabulacao AS suggested, {confidence_sql} AS confidence)"
        )

    global_counts = counts.groupBy("tabulacao").agg(F.sum("count").alias("n"))
    by_queue = counts.groupBy("fila", "tabulacao").agg(F.sum("count").alias("n"))
    queues = by_queue.groupBy("fila").agg(
        F.sum("n").alias("n_queue"),
        select_top_code("n", "sum(n) + 1").alias("for_queue"),
    )
    with_prior = lookup_join(
        lookup_join(counts, by_queue, ["fila", "tabulacao"]), queues, ["fila"]
    )
    # The queue's most frequent code is a candidate at every entry point, even if unobserved there.
    candidates = with_prior.selectExpr(
        *keys,
        f"""stack(2, tabulacao, count, count + {_PRIOR_WEIGHT} * n / (n_queue + 1),
                     for_queue.suggested, 0L, {_PRIOR_WEIGHT} * for_queue.confidence)
            AS (tabulacao, n, smoothed)""",
    )
    contexts = candidates.groupBy(keys).agg(
        select_top_code("smoothed", f"sum(n) + {_PRIOR_WEIGHT}").alias("for_context")
    )

    score_df = lookup_join(
        lookup_join(handled.filter(~is_past), contexts, keys), queues, ["fila"]
    )
    global_fallback = global_counts.agg(select_top_code("n", "sum(n) + 1")).scalar()
    suggestion = coalesce("for_context", "for_queue", global_fallback)
    return score_df.withColumn("suggestion", suggestion).select(
        *SESSION_KEY, "picked_up_at", "tabulacao", "suggestion.*"
    )


def outcome_code_suggestion(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 8)
) -> DataFrame:
    """Return a suggested outcome code and its confidence for every recently picked-up session."""
    return suggest_outcomes(SESSIONS.read(spark, data_dir), as_of)

"""Agent performance and handoff reports built from sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    to_date,
    trunc,
)

from daybook.functions.forms import list_items, explode_adjacent_pairs
from daybook.functions.sessions import PICKED_UP_AT, duration, valid_rating
from daybook.functions.text import clean_label
from daybook.operators import quantiles
from daybook.operators.graph import page_rank
from daybook.operators.keyed import lookup_join
from daybook.sources.parquet import SESSIONS
from daybook.sources.workspace import materialize


def scorecards(sessions: DataFrame) -> DataFrame:
    """Compute monthly metrics per first agent and rank agents by monthly session volume."""
    keys = ["agent", "month_start"]
    handled = sessions.dropna(subset=[PICKED_UP_AT, "primeiro_agente"]).select(
        "*",
        clean_label("primeiro_agente").alias("agent"),
        trunc(to_date(PICKED_UP_AT), "month").alias("month_start"),
        duration("response"),
        duration("handling"),
    )
    response_histogram = quantiles.histogram(
        handled,
        keys,
        "response_s",
        count_if(col("total_agentes") > 1).alias("n_handed_on"),
        *quantiles.partial_mean_aggregates(col("handling_s"), "handling"),
        *quantiles.partial_mean_aggregates(valid_rating(), "rating"),
    )
    metrics = response_histogram.groupBy(keys).agg(
        F.sum("n_rows").alias("n_sessions"),
        F.sum("n_handed_on").alias("n_handed_on"),
        quantiles.median("response_s").alias("median_response_s"),
        quantiles.merge_partial_means("handling").alias("mean_handling_s"),
        quantiles.merge_partial_means("rating").alias("mean_rating"),
    )

    # Derive ranks from agent counts per volume to avoid sorting a month's agents in a single task.
    rank_keys = ["month_start", "n_sessions"]
    volumes = (
        handled.groupBy(keys)
        .agg(count("*").alias("n_sessions"))
        .groupBy(rank_keys)
        .count()
    )
    cum_count = F.sum("count").over(
        Window.partitionBy("month_start").orderBy(desc("n_sessions"))
    )
    ranks = volumes.select(
        *rank_keys, (cum_count - col("count") + 1).alias("volume_rank")
    )
    return lookup_join(metrics, ranks, rank_keys, "inner")


def handoff_rank(sessions: DataFrame) -> DataFrame:
    """Compute each agent's outgoing and incoming handoffs and PageRank in the handoff graph."""
    # Append a null sentinel so the last agent in each list also appears as a source node.
    path = array_append(list_items(lower("agentes")), lit(None).cast("string"))
    pairs = sessions.select(path.alias("path")).select(
        explode_adjacent_pairs("path", "source", "target")
    )
    weights = pairs.groupBy("source", "target").agg(count("*").alias("weight"))
    edges = materialize(weights, "handoffs")
    handoffs = edges.filter("source != target")
    scores = page_rank(edges.select(col("source").alias("node")).distinct(), handoffs)
    totals = (
        handoffs.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, back)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("n_given"), F.sum("back").alias("n_received"))
    )
    ranked = scores.join(totals, "node", "left").fillna(0)
    return ranked.selectExpr("node AS agent", "n_given", "n_received", "score")


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's monthly session count, handoffs, response time, rating and rank."""
    return scorecards(SESSIONS.read(spark, data_dir))


def agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents with PageRank by the handoffs they receive, directly or indirectly."""
    return handoff_rank(SESSIONS.read(spark, data_dir))

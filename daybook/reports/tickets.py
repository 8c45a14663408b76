"""Reports on session durations, ticket journeys, queue transfers and bot containment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    size,
    split,
    struct,
    when,
)

from daybook.functions.forms import list_items, explode_adjacent_pairs
from daybook.functions.sessions import ENDED_AT, PICKED_UP_AT, STARTED_AT, duration
from daybook.functions.text import label_or_none, row_digest
from daybook.layouts import SESSION_DURATIONS, SESSION_KEY
from daybook.sources.parquet import SESSIONS


def durations_in_seconds(sessions: DataFrame) -> DataFrame:
    """Return each session's key, its five durations in seconds and a count of parse failures."""
    parsed = sessions.select("*", *map(duration, SESSION_DURATIONS))
    failure_count_expr = " + ".join(
        f"int({raw_col} IS NOT NULL AND {measure}_s IS NULL)"
        for measure, raw_col in SESSION_DURATIONS.items()
    )
    duration_cols = [f"{measure}_s" for measure in SESSION_DURATIONS]
    return parsed.selectExpr(
        *SESSION_KEY, *duration_cols, f"{failure_count_expr} AS n_unreadable"
    )


def journeys(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and aggregate to one row per ticket, with its first and last queue."""
    required = [*SESSION_KEY, STARTED_AT, ENDED_AT, "tempo_fila", "total_de_mensagens"]
    others_hash = row_digest(c for c in sessions.columns if c not in required).alias(
        "others"
    )
    deduplicated = (
        sessions.filter("protocolo IS NOT NULL")
        .select(*required, others_hash)
        .distinct()
    )
    # Struct ordering puts nulls first; the isnull flags make them sort last.
    sort_key = struct(isnull(STARTED_AT), STARTED_AT, isnull("fila"), "fila")
    return deduplicated.groupBy("protocolo").agg(
        F.min(sort_key)["fila"].alias("first_queue"),
        F.max(sort_key)["fila"].alias("last_queue"),
        count("*").alias("n_sessions"),
        count_distinct("fila").alias("n_queues"),
        F.min(STARTED_AT).alias("started_at"),
        when(count(ENDED_AT) == count("*"), F.max(ENDED_AT)).alias("ended_at"),
        F.sum(duration("wait")).alias("wait_s"),
        F.sum("total_de_mensagens").alias("n_messages"),
    )


def transfer_flows(sessions: DataFrame) -> DataFrame:
    """Count transfers from queue to queue along each ticket's longest reported path."""
    all_paths = sessions.filter(
        "protocolo IS NOT NULL AND contains(filas, ',')"
    ).select("protocolo", list_items(col("filas")).alias("path"))
    sort_key = struct(-size("path"), array_join("path", ",").alias("text"))
    paths = all_paths.groupBy("protocolo").agg(
        split(F.min(sort_key)["text"], ",").alias("path")
    )
    transfers = paths.select(
        "protocolo", explode_adjacent_pairs("path", "from_queue", "to_queue")
    )
    flows = (
        transfers.filter("from_queue != to_queue")
        .groupBy("from_queue", "to_queue")
        .agg(
            count("*").alias("n_transfers"),
            count_distinct("protocolo").alias("n_tickets"),
        )
    )
    total_outgoing = F.sum("n_transfers").over(Window.partitionBy("from_queue"))
    return flows.withColumn("transfer_share", col("n_transfers") / total_outgoing)


def containment(sessions: DataFrame) -> DataFrame:
    """Compute the share of closed sessions handled only by the bot. Null labels mark subtotals."""
    is_contained = isnull(PICKED_UP_AT) & isnull("tempo_fila")
    bot_messages = when(is_contained, col("total_de_mensagens_do_bot").cast("double"))
    # Pre-aggregate by raw label so that normalization and the rollup process only a few rows.
    by_raw_label = sessions.filter(isnotnull(ENDED_AT)).groupBy("canal", "entrada")
    counts = by_raw_label.agg(
        count("*").alias("n_rows"),
        count_if(is_contained).alias("n_settled"),
        F.sum(bot_messages).alias("bot_messages"),
        count(bot_messages).alias("n_counted"),
    )
    labels = {
        "channel": label_or_none("canal"),
        "entry_point": label_or_none("entrada"),
    }
    return (
        counts.withColumns(labels)
        .rollup(*labels)
        .agg(
            expr("sum(n_rows) AS n_sessions"),
            expr("sum(n_settled) AS n_contained"),
            expr("sum(n_settled) / sum(n_rows) AS contained_share"),
            expr("try_divide(sum(bot_messages), sum(n_counted)) AS mean_bot_messages"),
        )
    )


def session_durations_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five duration strings of every stored session into seconds."""
    return durations_in_seconds(SESSIONS.read(spark, data_dir))


def ticket_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored sessions to one row per ticket."""
    return journeys(SESSIONS.read(spark, data_dir))


def queue_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between queues, to identify where customers are misrouted."""
    return transfer_flows(SESSIONS.read(spark, data_dir))


def bot_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot containment rate by channel and entry point."""
    return containment(SESSIONS.read(spark, data_dir))

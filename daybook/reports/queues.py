"""Service metrics per queue."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    percentile_approx,
    row_number,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from daybook.functions.local_time import start_of_day
from daybook.functions.sessions import (
    ENDED_AT,
    PICKED_UP_AT,
    STARTED_AT,
    duration,
    session_date,
    valid_rating,
)
from daybook.functions.text import clean_label, normalize_nfc
from daybook.operators import quantiles
from daybook.sources.parquet import SESSIONS

# The rank error of an estimated percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def daily_service(sessions: DataFrame) -> DataFrame:
    """Aggregate volume, pickups, abandonment, wait time and rating per queue and day."""
    keys = ["fila", "session_date"]
    is_abandoned = isnull(PICKED_UP_AT) & isnotnull(ENDED_AT) & isnotnull("tempo_fila")
    wait_histogram = quantiles.histogram(
        sessions.filter(isnotnull(STARTED_AT)).select(
            "*", session_date(), duration("wait")
        ),
        keys,
        "wait_s",
        count(PICKED_UP_AT).alias("n_handled"),
        count_if(is_abandoned).alias("n_abandoned"),
        *quantiles.partial_mean_aggregates(valid_rating(), "rating"),
    )
    return wait_histogram.groupBy(keys).agg(
        F.sum("n_rows").alias("n_sessions"),
        F.sum("n_handled").alias("n_handled"),
        F.sum("n_abandoned").alias("n_abandoned"),
        quantiles.mean("wait_s").alias("mean_wait_s"),
        quantiles.quantile("wait_s", Fraction(9, 10)).alias("p90_wait_s"),
        quantiles.merge_partial_means("rating").alias("mean_rating"),
    )


def duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of wait, response and handling time per queue."""
    metrics = [
        duration(metric).alias(metric) for metric in ("wait", "response", "handling")
    ]
    aggregates = [
        struct(
            count(metric).alias("n_values"),
            percentile_approx(metric, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "seconds"
            ),
        ).alias(metric)
        for metric in ("wait", "response", "handling")
    ]
    per_queue = sessions.select("fila", *metrics).groupBy("fila").agg(*aggregates)
    per_metric = per_queue.unpivot("fila", None, "metric", "summary").filter(
        "summary.n_values > 0"
    )
    return per_metric.selectExpr(
        "fila",
        "metric",
        "summary.n_values",
        "summary.seconds[0] AS p50_s",
        "summary.seconds[1] AS p90_s",
        "summary.seconds[2] AS p99_s",
    )


def top_outcomes(sessions: DataFrame, places: int = 3) -> DataFrame:
    """Return the most frequent normalized outcome codes per queue and month."""
    keys = ["month_start", "fila"]
    month = trunc(to_date(STARTED_AT), "month").alias("month_start")
    with_outcome = sessions.dropna(subset=["fila", STARTED_AT, "tabulacao"])
    raw_counts = (
        with_outcome.groupBy(month, "fila", "tabulacao")
        .count()
        .filter("trim(tabulacao) != ''")
    )
    outcomes = (
        raw_counts.withColumn("outcome", normalize_nfc(clean_label("tabulacao")))
        .groupBy(*keys, "outcome")
        .agg(F.sum("count").alias("n_sessions"))
    )
    totals = raw_counts.groupBy(keys).agg(F.sum("count").alias("n_coded"))
    rank = row_number().over(
        Window.partitionBy(keys).orderBy(desc("n_sessions"), "outcome")
    )
    top_n = outcomes.withColumn("place", rank).filter(col("place") <= places)
    return top_n.join(totals, keys).selectExpr(
        *keys, "place", "outcome", "n_sessions", "n_sessions / n_coded AS outcome_share"
    )


def peak_backlog(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per queue and day, and when the peak was first reached.

    A sweep line computes each day's running total from zero. The backlog carried over midnight is
    then added from one row per queue and day, to avoid sorting a queue's full history in one task.
    """
    closed = sessions.filter(isnotnull("fila") & (col(ENDED_AT) > col(STARTED_AT)))
    deltas = closed.selectExpr(
        "fila", f"stack(2, {STARTED_AT}, 1, {ENDED_AT}, -1) AS (at, step)"
    )
    net_deltas = deltas.groupBy("fila", "at").agg(F.sum("step").alias("step"))
    day_window = Window.partitionBy("fila", "day").orderBy("at")
    running_totals = net_deltas.withColumn("day", to_date("at")).withColumn(
        "rise", F.sum("step").over(day_window)
    )
    daily = running_totals.groupBy("fila", "day").agg(
        F.sum("step").alias("net"),
        F.min("at").alias("first_at"),
        F.min(struct((-col("rise")).alias("fall"), "at")).alias("top"),
    )

    queue_window = Window.partitionBy("fila").orderBy("day")
    closing_backlog = F.sum("net").over(queue_window)
    fill_until = when(closing_backlog > 0, date_sub(lead("day").over(queue_window), 1))
    backlog = daily.withColumns(
        {"left_open": closing_backlog, "until": coalesce(fill_until, "day")}
    )
    gap_filled = backlog.withColumn("open_date", explode(sequence("day", "until")))

    opening_backlog = col("left_open") - col("net")
    max_increase = -col("top.fall")
    day_start = start_of_day(col("open_date"))
    is_gap_day = col("open_date") > col("day")
    peaks_at_start = (max_increase <= 0) & (col("first_at") > day_start)
    peak = when(is_gap_day, col("left_open")).when(peaks_at_start, opening_backlog)
    return gap_filled.select(
        "fila",
        "open_date",
        peak.otherwise(opening_backlog + max_increase).alias("peak_open"),
        when(is_gap_day | peaks_at_start, day_start)
        .otherwise(col("top.at"))
        .alias("peak_at"),
    ).filter("peak_open > 0")


def queue_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily service metrics per queue."""
    return daily_service(SESSIONS.read(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each queue's wait, response and handling time percentiles over the full history."""
    return duration_percentiles(SESSIONS.read(spark, data_dir))


def top_outcomes_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent outcome codes per queue and month."""
    return top_outcomes(SESSIONS.read(spark, data_dir))


def queue_peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent open sessions per queue."""
    return peak_backlog(SESSIONS.read(spark, data_dir))

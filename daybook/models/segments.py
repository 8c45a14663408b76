"""Cluster sessions into segments to guide routing and bot design."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    rint,
    stddev_pop,
    zeroifnull,
)

from daybook.functions.sessions import ENDED_AT, PICKED_UP_AT, duration, valid_rating
from daybook.layouts import SESSION_KEY
from daybook.models.features import log1p_clamped
from daybook.sources.parquet import SESSIONS
from daybook.sources.workspace import Run, materialize

# Maps each feature to the labels for segments well below and well above its mean.
_TRAITS = {
    "bot_s": ("skips the bot", "long with the bot"),
    "wait_s": ("no wait", "long wait"),
    "handling_s": ("no handling", "long handling"),
    "customer_messages": ("quiet customer", "talkative customer"),
    "agent_messages": ("few agent messages", "many agent messages"),
    "bot_messages": ("few bot messages", "many bot messages"),
    "queues": ("one queue", "transferred"),
    "agents": ("no agent", "handed on"),
}
_COUNTS = {
    "customer_messages": "total_de_mensagens_do_cliente",
    "agent_messages": "total_de_mensagens_do_agente",
    "bot_messages": "total_de_mensagens_do_bot",
    "queues": "total_de_filas",
    "agents": "total_agentes",
}

# In standard deviations: the grid cell width, the clipping limit for outliers, and the threshold
# for including a trait in a segment's description.
_CELL_WIDTH = 0.5
_OUTLIER_LIMIT = 4.0
_TRAIT_THRESHOLD = 0.6


def assign_segments(sessions: DataFrame, n_segments: int, seed: int = 1) -> DataFrame:
    """Return each finished session with its metrics, ``segment`` and the segment's ``traits``.

    Runs k-means on the log-transformed, standardised metrics. Sessions are first binned into a fine
    grid and the model is fitted on the count-weighted cells, whose number barely grows with the
    data. Open sessions are excluded because their metrics aren't final.
    """
    metrics = sessions.filter(isnotnull(ENDED_AT)).select(
        *SESSION_KEY,
        *map(duration, ("bot", "wait", "handling")),
        *(col(column).alias(name) for name, column in _COUNTS.items()),
        isnotnull(PICKED_UP_AT).alias("handled"),
        valid_rating().cast("double").alias("rating"),
    )
    log_metrics = [log1p_clamped(col(name)) for name in _TRAITS]
    n_rows, means, stddevs = metrics.select(
        count("*"), array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    ).first()
    if n_rows == 0:
        return metrics.withColumns({"segment": lit(0), "traits": lit("")})

    limit = lit(_OUTLIER_LIMIT)
    z_scores = [
        greatest(-limit, least(limit, (value - mean) / (stddev or 1.0)))
        for value, mean, stddev in zip(log_metrics, means, stddevs)
    ]
    bin_indices = (rint(z_score / _CELL_WIDTH) for z_score in z_scores)
    cell_coords = [
        (index * _CELL_WIDTH).alias(name) for name, index in zip(_TRAITS, bin_indices)
    ]
    cells = materialize(metrics.groupBy(cell_coords).count(), "segment-cells")
    # Seeded initialisation is only reproducible if the cell order is deterministic.
    n_partitions = sessions.sparkSession.sparkContext.defaultParallelism
    cells = cells.repartition(n_partitions, *_TRAITS).sortWithinPartitions(*_TRAITS)
    kmeans = KMeans(
        k=n_segments, seed=seed, tol=1e-2, weightCol="count", predictionCol="segment"
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector(array(*_TRAITS))))
    points = metrics.withColumn("features", array_to_vector(array(*z_scores)))
    traits = lit([_describe_centroid(centroid) for centroid in model.clusterCenters()])
    return (
        model.transform(points)
        .drop("features")
        .withColumn("traits", get(traits, "segment"))
    )


def _describe_centroid(centroid: list[float]) -> str:
    top_traits = sorted(
        zip(centroid, _TRAITS.values()), key=lambda trait: -abs(trait[0])
    )[:3]
    labels = [
        high if z > 0 else low
        for z, (low, high) in top_traits
        if abs(z) >= _TRAIT_THRESHOLD
    ]
    return ", ".join(labels) or "average"


def describe_segments(sessions: DataFrame, run: Run, n_segments: int = 6) -> DataFrame:
    """Write each session's segment to ``assignments``, and return one row per segment.

    Each row has the segment's size, median metrics, share handled by agents, and mean rating.
    """
    assignments = run.save("assignments", assign_segments(sessions, n_segments))
    profiles = assignments.groupBy("segment", "traits").agg(
        count("*").alias("n_sessions"),
        avg(col("handled").cast("int")).alias("handled_share"),
        avg("rating").alias("mean_rating"),
        *(
            percentile_approx(zeroifnull(name), 0.5, 200).alias(f"median_{name}")
            for name in _TRAITS
        ),
    )
    n_total = F.sum("n_sessions").over(Window.partitionBy())
    return profiles.withColumn("session_share", col("n_sessions") / n_total)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each finished session's segment, and return summary statistics per segment."""
    return describe_segments(
        SESSIONS.read(spark, data_dir), Run.fresh(spark, "segments")
    )

"""Predict low customer ratings, training on the minority of sessions that are rated."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    to_date,
    zeroifnull,
)

from daybook.functions.sessions import (
    ENDED_AT,
    PICKED_UP_AT,
    STARTED_AT,
    duration,
    valid_rating,
)
from daybook.functions.text import label_or_none
from daybook.layouts import SESSION_KEY
from daybook.models.features import log1p_clamped
from daybook.sources.parquet import SESSIONS

# Categorical features are hashed, so the model has a fixed size and needs no vocabulary.
_N_HASHED_FEATURES = 1 << 14
_LABELS = ("fila", "canal", "substatus", "tabulacao")
_DURATIONS = ("bot", "wait", "response", "handling")


def _features() -> dict[str, Column]:
    numeric_features = {
        "n_queues": log1p_clamped(col("total_de_filas")),
        "n_agents": log1p_clamped(col("total_agentes")),
        "n_messages": log1p_clamped(col("total_de_mensagens_do_cliente")) - 2,
        "abandoned": (isnull(PICKED_UP_AT) & isnotnull("tempo_fila")).cast("double"),
    }
    for metric in _DURATIONS:
        seconds = col(f"{metric}_s")
        # Scale to minutes to keep the log values near zero and speed up convergence.
        numeric_features[f"{metric}_minutes"] = zeroifnull(log((seconds + 1) / 60))
        numeric_features[f"no_{metric}"] = seconds.isNull().cast("double")
    return numeric_features | {f"{name}_label": label_or_none(name) for name in _LABELS}


def score_low_ratings(sessions: DataFrame, as_of: date) -> DataFrame:
    """Train on rated sessions started before ``as_of`` and score all sessions from that date on.

    Only finished sessions are used. ``p_low`` is the logistic regression probability of a rating
    below 3. If the training set has fewer than two classes, it is the smoothed low-rating rate.
    """
    features = _features()
    finished = sessions.dropna(subset=[STARTED_AT, ENDED_AT])
    finished = finished.select("*", *map(duration, _DURATIONS))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    dataset = hasher.transform(finished.withColumns(features)).select(
        *SESSION_KEY,
        col(STARTED_AT).alias("started_at"),
        (valid_rating() < 3).alias("is_low"),
        "features",
    )
    is_past = to_date("started_at") < lit(as_of)
    train_df = dataset.filter(is_past & isnotnull("is_low"))
    score_df = dataset.filter(~is_past)

    n_rated, n_low = train_df.select(count("*"), count_if("is_low")).first()
    if 0 < n_low < n_rated:
        # Regularisation acts as a fixed prior on the weights, weakening as the training set grows.
        classifier = LogisticRegression(
            regParam=4 / n_rated, standardization=False, maxIter=30, tol=1e-4
        )
        label = col("is_low").cast("double").alias("label")
        model = classifier.fit(train_df.select(label, "features"))
        score_df = model.transform(score_df)
        p_low = vector_to_array(col("probability"))[1]
    else:
        p_low = lit((n_low + 1) / (n_rated + 2))
    return score_df.select(*SESSION_KEY, "started_at", "is_low", p_low.alias("p_low"))


def low_rating_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 8)
) -> DataFrame:
    """Return the probability of a low rating for every recent finished session, rated or not."""
    return score_low_ratings(SESSIONS.read(spark, data_dir), as_of)

"""A Bradley-Terry quality classifier.

A text's strength is a weighted sum of its features, and it is preferred over another text with
probability sigmoid(strength difference). The weights are learned from preference pairs. Pairs give
only a relative ranking, so the decision threshold is set at a quantile of the strengths.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, lit, xxhash64

from daybook.llm.batches import map_text_column
from daybook.llm.frames import saved, with_running_total
from daybook.llm.kernels import ragged, text_stats
from daybook.llm.kernels.texts import TextBuffer

_PAIRS_PER_EXAMPLE = 8
_MAX_NEWTON_STEPS = 50


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    score_at_cut: float = 0.5,
    max_pairs: int = 40_000,
    seed: int = 0,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, and ``quality`` as 0 or 1) and score every document.

    Returns ``doc_id``, ``strength``, ``score`` (0 to 1) and ``kept`` for each row. The weights are
    fitted on a seeded sample of at most ``max_pairs`` pairs. The threshold, where the score equals
    ``score_at_cut``, is the ``drop_share`` quantile of all strengths. By default it is the quantile
    of the labelled strengths that matches the fraction labelled 0.

    Null texts are treated as empty, and identical texts get identical scores. Null labels and
    labels with no matching document are ignored; duplicate labels resolve to their minimum.
    Training needs both classes: otherwise all strengths are 0 and every row is kept.
    """
    features = saved(text_features(docs), "quality-features")
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(F.min("quality").alias("quality")).join(
        features, "doc_id", "left_semi"
    )
    valid_labels = saved(valid_labels, "quality-labels")
    weights = fit_weights(
        features,
        sample_preference_pairs(valid_labels, max_pairs, seed),
        max_pairs,
        seed=seed,
    )
    strength = sum(
        (col("features")[i] * w for i, w in enumerate(weights.tolist())), lit(0.0)
    )
    strengths = saved(
        features.select("doc_id", strength.alias("strength")), "quality-strengths"
    )

    if drop_share is None:
        labelled = saved(strengths.join(valid_labels, "doc_id"), "labelled-strengths")
        threshold = strength_quantile(
            labelled, labelled.selectExpr("avg(1 - quality)").first()[0] or 0
        )
    else:
        threshold = strength_quantile(strengths, drop_share)
    odds_against = exp(threshold - col("strength")) * (1 - score_at_cut)
    scored = strengths.withColumn("score", score_at_cut / (score_at_cut + odds_against))
    return scored.withColumn("kept", col("score") >= score_at_cut)


def text_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``features`` extracted from its full text."""
    return docs.select(
        "doc_id",
        map_text_column(docs, _extract_feature_lists, "array<float>").alias("features"),
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_pairs`` seeded pairs of a ``winner`` (label 1) and a ``loser`` (label 0)."""
    n_examples = max(max_pairs // _PAIRS_PER_EXAMPLE, 1)
    ids_by_role = {}
    for role, quality in (("winner", 1), ("loser", 0)):
        shuffled = labels.filter(col("quality") == quality).orderBy(
            xxhash64("doc_id", lit(seed))
        )
        ids_by_role[role] = shuffled.limit(n_examples).toArrow()["doc_id"].to_numpy()
    n_minority, n_majority = sorted(map(len, ids_by_role.values()))
    n_pairs = min(max_pairs, n_minority * n_majority)
    rng = np.random.default_rng(seed)
    pairs = {
        role: rng.permutation(np.resize(ids, n_pairs))
        for role, ids in ids_by_role.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_weights(
    features: DataFrame,
    pairs: DataFrame,
    max_pairs: int,
    l2_penalty: float = 1e-4,
    seed: int = 0,
) -> np.ndarray:
    """Minimise the logistic loss on the feature differences of (``winner``, ``loser``) pairs.

    At most ``max_pairs`` pairs and their documents' features are collected to the driver. Pairs
    with an unknown document are ignored. Returns an empty array if no pairs remain.
    """
    shuffled = pairs.select("winner", "loser").orderBy(
        xxhash64("winner", "loser", lit(seed))
    )
    sample = shuffled.dropna().limit(max_pairs).toArrow()
    pair_ids = np.stack(
        [column.to_numpy().astype(np.int64) for column in sample.columns]
    )
    sampled_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )
    features_by_doc = features.join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    ).groupBy("doc_id")
    examples = (
        features_by_doc.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = examples["doc_id"].to_numpy()
    winner_indices, loser_indices = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(winner_indices):
        return np.zeros(0)
    feature_matrix = np.stack(examples["features"].to_numpy()).astype(np.float64)
    return _fit_logistic_newton(
        feature_matrix[winner_indices] - feature_matrix[loser_indices], l2_penalty
    )


def strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the exact ``quantile`` of ``strength``, using the midpoint between adjacent values."""
    if not 0 <= quantile <= 1:
        raise ValueError("A share must lie between 0 and 1")
    n_below = round(quantile * strengths.count())
    value_counts = strengths.groupBy("strength").count()
    ranked = with_running_total(value_counts, ["strength"], col("count"), "below")
    boundary_values = ranked.filter(
        lit(n_below).between(col("below"), col("below") + col("count"))
    )
    return boundary_values.agg(avg("strength")).first()[0] or 0.0


def _fit_logistic_newton(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - feature_diffs.T @ error_prob / n_pairs
        hessian = (
            (feature_diffs.T * (error_prob * (1 - error_prob)))
            @ feature_diffs
            / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(n_features), gradient)
        weights -= step
        if math.hypot(*step) < 1e-8:
            break
    return weights


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    features = text_stats.extract_features(TextBuffer(column)).astype(np.float32)
    return ragged.to_lists(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )

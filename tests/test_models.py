from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from daybook.functions.sessions import PICKED_UP_AT, STARTED_AT
from daybook.layouts import SESSION_SCHEMA
from daybook.models.low_rating import score_low_ratings
from daybook.models.outcome_codes import suggest_outcomes
from daybook.models.segments import describe_segments
from daybook.models.volume_forecast import forecast_volumes, forecast_daily_totals
from daybook.sources.parquet import SESSIONS
from tests.builders import at, row_counts, day, make_df, read_run_output, session


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return SESSIONS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return SESSIONS.read(spark, odd_dir)


def mask_future_values(sessions, time_column: str, column: str):
    """Set `column` to null unless `time_column` is before January 8."""
    return sessions.withColumn(column, when(to_date(time_column) < day(8), col(column)))


def test_low_ratings_are_predicted_on_held_out_sessions(sample):
    predictions = score_low_ratings(sample, day(8)).collect()
    pos_scores, neg_scores = (
        np.array([r.p_low for r in predictions if r.is_low is label])
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.75
    assert np.mean([*pos_scores, *neg_scores]) == pytest.approx(
        len(pos_scores) / (len(pos_scores) + len(neg_scores)), abs=0.05
    )

    masked_predictions = score_low_ratings(
        mask_future_values(sample, STARTED_AT, "nota"), day(8)
    ).collect()
    assert sorted(r.p_low for r in masked_predictions) == pytest.approx(
        sorted(r.p_low for r in predictions)
    )


@pytest.mark.parametrize("as_of", [day(25), day(1) - timedelta(days=10)])
def test_edge_case_sessions_are_scored_even_without_training_data(odd, as_of):
    scores = [row.p_low for row in score_low_ratings(odd, as_of).collect()]
    holdout = odd.filter(to_date(STARTED_AT) >= as_of).dropna(subset="fim_atendimento")
    assert len(scores) == holdout.count() and all(0 <= score <= 1 for score in scores)


def test_outcomes_are_predicted_on_held_out_sessions(sample):
    predictions = suggest_outcomes(sample, day(8))
    labeled_rows = predictions.dropna(subset="tabulacao").collect()
    accuracy = np.mean([row.suggested == row.tabulacao for row in labeled_rows])
    assert accuracy >= 0.48
    assert np.mean([row.confidence for row in labeled_rows]) == pytest.approx(
        accuracy, abs=0.08
    )
    masked_predictions = suggest_outcomes(
        mask_future_values(sample, PICKED_UP_AT, "tabulacao"), day(8)
    )
    assert row_counts(masked_predictions.drop("tabulacao")) == row_counts(
        predictions.drop("tabulacao")
    )


def test_unseen_contexts_fall_back_to_broader_contexts(spark):
    def make_handled_session(
        ticket, queue, entry_point, day_of_month, outcome_code=None
    ):
        return session(
            ticket,
            queue,
            entrada=entry_point,
            tabulacao=outcome_code,
            **{PICKED_UP_AT: at(day_of_month)},
        )

    train_rows = [make_handled_session("", "1", "app", 1, "sold")] * 30 + [
        make_handled_session("", "1", "shop", 1, "swap")
    ] * 20
    train_rows += [make_handled_session("", None, None, 1, "asked")] * 40
    holdout_rows = [
        make_handled_session("seen", "1", "Shop ", 9),
        make_handled_session("new entry", "1", "fax", 9),
        make_handled_session("new queue", "2", "app", 9),
    ]
    predictions = suggest_outcomes(
        make_df(spark, SESSION_SCHEMA, train_rows + holdout_rows), day(8)
    )
    expected = {"seen": "swap", "new entry": "sold", "new queue": "asked"}
    assert row_counts(predictions, "protocolo", "suggested") == Counter(
        expected.items()
    )
    untrained_predictions = suggest_outcomes(
        make_df(spark, SESSION_SCHEMA, holdout_rows), day(8)
    )
    assert row_counts(untrained_predictions, "suggested", "confidence") == {
        (None, None): 3
    }


def test_forecast_beats_seasonal_naive_baseline(sample):
    volumes = row_counts(sample.select("fila", to_date(STARTED_AT)))
    last_week = {day(number).weekday(): day(number) for number in range(6, 13)}
    forecast = forecast_volumes(sample, day(12))
    rows = forecast.collect()
    assert all(row.n_actual == volumes[row.fila, row.forecast_date] for row in rows)
    forecast_error = sum(abs(row.forecast - row.n_actual) for row in rows)
    baseline = (
        volumes[row.fila, last_week[row.forecast_date.weekday()]] for row in rows
    )
    baseline_error = sum(
        abs(prediction - row.n_actual) for prediction, row in zip(baseline, rows)
    )
    assert forecast_error <= 0.85 * baseline_error
    history_only_forecast = forecast_volumes(
        sample.filter(to_date(STARTED_AT) <= day(12)), day(12)
    )
    assert row_counts(history_only_forecast.drop("n_actual")) == row_counts(
        forecast.drop("n_actual")
    )


def test_forecast_uses_old_volumes_and_tolerates_outlier_timestamp(spark):
    def make_past_session(queue: str, days_ago: int) -> dict:
        return session("x", queue, **{STARTED_AT: at(12) - timedelta(days=days_ago)})

    rows = [make_past_session("busy", days_ago) for days_ago in range(140)] * 5 + [
        make_past_session("busy", 19_000)
    ]
    rows += [
        make_past_session("dormant", days_ago) for days_ago in range(100, 140)
    ] * 10
    forecast = forecast_volumes(make_df(spark, SESSION_SCHEMA, rows), day(12))
    min_forecast = dict(forecast.groupBy("fila").min("forecast").collect())
    assert (
        0 < min_forecast["dormant"] < min_forecast["busy"] and min_forecast["busy"] > 3
    )


def test_missing_day_does_not_bias_trend():
    days = [day(31) - timedelta(days=days_ago) for days_ago in range(56)]
    totals = {d: 100 if d.weekday() < 5 else 20 for d in days if d != day(29)}
    thursday = day(31) + timedelta(days=1)
    saturday = day(31) + timedelta(days=3)
    assert forecast_daily_totals(
        totals, day(31), [thursday, saturday]
    ) == pytest.approx([100, 20])


def test_edge_case_sessions_yield_finite_forecast_for_every_queue_and_day(odd):
    rows = forecast_volumes(odd, day(23)).collect()
    assert set(Counter(row.fila for row in rows).values()) == {14}
    assert all(0 <= row.forecast < 1000 for row in rows)


def test_segmentation_recovers_synthetic_clusters(spark, run):
    def make_segment_features(n: int) -> dict[str, dict]:
        return {
            "bot": {"tempo_no_bot": f"0:02:{n:02}", "total_de_mensagens_do_bot": 9},
            "abandoned": {
                "tempo_fila": f"1:{n:02}:00",
                "tempo_no_bot": "?",
                "total_agentes": -1,
            },
            "transferred": {
                "tempo_atendimento_humano": f"0:30:{n:02}",
                "total_de_filas": 4,
                "total_agentes": 3,
                "nota": Decimal(2),
            },
        }

    rows = [
        session(k, fim_atendimento=at(1), **v)
        for n in range(30)
        for k, v in make_segment_features(n).items()
    ]
    sessions = make_df(spark, SESSION_SCHEMA, [*rows, session("still open")])
    profiles = describe_segments(sessions, run, n_segments=3).collect()
    assert (
        list(
            row_counts(
                read_run_output(run, "assignments"), "protocolo", "segment"
            ).values()
        )
        == [30] * 3
    )
    assert [row.session_share for row in profiles] == pytest.approx([1 / 3] * 3)
    (transferred,) = (row for row in profiles if "transferred" in row.traits)
    assert (transferred.median_queues, transferred.mean_rating) == (4, 2)

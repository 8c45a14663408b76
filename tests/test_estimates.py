"""Compare estimates with exact results, using enough rows to put the sketches in estimation mode."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from daybook.audits.tables import profile_columns
from daybook.layouts import SESSION_SCHEMA
from daybook.reports.contacts import active_contacts, frequent_contacts
from daybook.reports.queues import duration_percentiles
from daybook.sources.parquet import read_parquet
from tests.builders import at, row_counts, session, write


def build_rows() -> list[dict]:
    rng = random.Random(7)
    rows = []
    for i in range(60_000):
        wait_seconds = int(rng.lognormvariate(5, 1.5))
        uniform_contact = f"c{rng.randrange(90_000)}"
        skewed_contact = f"probe{int(rng.expovariate(0.1))}"
        contact = rng.choice(
            [uniform_contact] * 12 + [None, "", "anonimo", skewed_contact]
        )
        wait_text = f"{wait_seconds // 3600}:{wait_seconds // 60 % 60:02}:{wait_seconds % 60:02}"
        is_parseable = rng.random() < 0.9
        rows.append(
            session(
                str(i),
                rng.choice([None, "7", "007"]),
                canal=rng.choice(["App", " app", "app", "APP", None, ""]),
                id_contato=contact,
                primeira_mensagem_do_cliente=at(1)
                + timedelta(days=2 * rng.randrange(20)),
                tempo_fila=wait_text if is_parseable else rng.choice([None, "-", ""]),
                substatus=rng.choice(["", "😀😀😀", None]),
                wait=wait_seconds if is_parseable else None,
            )
        )
    return rows


ROWS = build_rows()


@pytest.fixture(scope="module")
def sessions(spark, tmp_path_factory):
    path = write(
        tmp_path_factory.mktemp("estimates") / "sessions.parquet", SESSION_SCHEMA, ROWS
    )
    return read_parquet(spark, SESSION_SCHEMA, path).repartition(5)


def approx_count(n_distinct: int):
    return pytest.approx(n_distinct, rel=0.05, abs=2)


def test_column_profile(sessions):
    profiles = profile_columns(sessions, "sessions").collect()
    assert [profile.column_name for profile in profiles] == SESSION_SCHEMA.names
    for profile in profiles:
        values = [v for row in ROWS if (v := row.get(profile.column_name)) is not None]
        assert (profile.n_rows, profile.n_null) == (len(ROWS), len(ROWS) - len(values))
        lengths = [len(value) for value in values if isinstance(value, str)]
        assert profile.max_chars == max(lengths, default=None)
        assert profile.approx_distinct == (
            approx_count(len(set(values))) if values else 0
        )


def test_active_contacts_use_calendar_day_windows_and_ignore_duplicates(sessions):
    contact_sessions = [
        (
            "app" if row["canal"] else "(none)",
            row["primeira_mensagem_do_cliente"].date(),
            contact,
        )
        for row in ROWS
        if (contact := row["id_contato"]) not in (None, "", "anonimo")
    ]
    estimates_df = active_contacts(sessions)
    session_counts = Counter(record[:2] for record in contact_sessions)
    assert estimates_df.count() == len(session_counts)
    for row in estimates_df.collect():
        assert row.n_sessions == session_counts[row.channel, row.session_date]
        ages = [
            ((row.session_date - d).days, c)
            for channel, d, c in contact_sessions
            if channel == row.channel
        ]
        for window_days in (1, 7, 30):
            assert row[f"contacts_{window_days}d"] == approx_count(
                len({c for age, c in ages if 0 <= age < window_days})
            )
    with_duplicates_df = active_contacts(sessions.union(sessions).repartition(3))
    assert row_counts(with_duplicates_df.drop("n_sessions")) == row_counts(
        estimates_df.drop("n_sessions")
    )


def test_percentiles_are_within_rank_error_tolerance(sessions):
    estimates = duration_percentiles(sessions).collect()
    assert {row[:2] for row in estimates} == {
        (queue, "wait") for queue in (None, "7", "007")
    }
    for row in estimates:
        waits = sorted(
            r["wait"] for r in ROWS if r["fila"] == row.fila and r["wait"] is not None
        )
        assert row.n_values == len(waits)
        for probability, value in [
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ]:
            low, high = (
                int((probability + rank_error) * len(waits))
                for rank_error in (-0.005, 0.005)
            )
            assert value in waits[low:high]


def test_finds_all_frequent_contacts_with_exact_counts(sessions):
    counts = Counter(row["id_contato"] for row in ROWS if row["id_contato"])
    total = counts.total()
    expected = {
        (contact, n, total) for contact, n in counts.items() if n >= 0.002 * total
    }
    assert len(expected) > 10
    assert row_counts(frequent_contacts(sessions)) == Counter(expected)

"""Agent presence reports built from login, break and logout events.

An on-duty account is shared by all sites and can heavily skew the events, so these reports avoid
sorting a person's full history in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from daybook.functions.local_time import floor_minutes, interval_to_seconds
from daybook.functions.sessions import PICKED_UP_AT, STARTED_AT
from daybook.functions.text import clean_label
from daybook.layouts import SESSION_KEY
from daybook.operators.ordered import Timeline, as_of_join
from daybook.sources.parquet import EVENTS, SESSIONS

# Maps each state-changing event to the resulting state. Entry order breaks timestamp ties.
STATE_AFTER = {
    "login": "available",
    "pausa": "paused",
    "retorno": "available",
    "logout": "offline",
}
LOGIN, LOGOUT = 1, len(STATE_AFTER)

# A longer gap between events indicates a missing event rather than continuous work.
MAX_INACTIVITY = timedelta(hours=16)

_MINUTES_PER_DAY = 24 * 60


def state_events(events: DataFrame) -> DataFrame:
    """Return the timestamped state events as ``person``, ``at`` and ``step``.

    ``step`` is the event's 1-based position in ``STATE_AFTER``.
    """
    step = array_position(lit(list(STATE_AFTER)), clean_label("evento")).alias("step")
    person = clean_label("pessoa").alias("person")
    cleaned = events.select(person, col("data_hora").alias("at"), step)
    return cleaned.filter("at IS NOT NULL AND step > 0")


def state_after(step: Column) -> Column:
    return get(lit(list(STATE_AFTER.values())), step.cast("int") - 1)


def _state_changes(events: DataFrame) -> DataFrame:
    """Return the resulting ``state`` for each person and state event timestamp."""
    by_timestamp = state_events(events).groupBy("person", "at")
    return by_timestamp.agg(state_after(F.max("step")).alias("state"))


def _state_slices(events: DataFrame, minutes: int) -> DataFrame:
    """Split each person's state intervals into time slots, with ``slot_start`` and ``length``."""
    timeline = Timeline(["person"], ["at"], to_date("at"))
    start = col("at")
    end = col("until")
    slot_size = lit(timedelta(minutes=minutes))
    spans = timeline.with_next(_state_changes(events), start, "until")
    spans = spans.filter(
        (end - start <= lit(MAX_INACTIVITY)) & (col("state") != "offline")
    )
    spans = spans.withColumn("first_slot", floor_minutes(start, minutes))
    n_slots = ceil(interval_to_seconds(end - col("first_slot")) / (minutes * 60))
    slot_start = col("first_slot") + slot_size * col("slot_number")
    return spans.withColumn(
        "slot_number", explode(sequence(lit(0), n_slots - 1))
    ).select(
        "person",
        "state",
        slot_start.alias("slot_start"),
        (least(end, slot_start + slot_size) - greatest(start, slot_start)).alias(
            "length"
        ),
    )


def shifts(events: DataFrame) -> DataFrame:
    """Sessionize each person's logins into shifts that end at a logout or inactivity timeout."""
    shift_events = (
        state_events(events).filter(col("step").isin(LOGIN, LOGOUT)).distinct()
    )

    def is_same_shift(prev: Column, curr: Column) -> Column:
        return (prev["step"] == LOGIN) & (
            curr["at"] - prev["at"] <= lit(MAX_INACTIVITY)
        )

    runs = Timeline(["person"], ["at", "step"], to_date("at")).collapse_runs(
        shift_events, is_same_shift
    )
    has_logout = col("last.step") == LOGOUT
    start = col("first.at")
    end = when(has_logout, col("last.at"))
    return runs.filter(col("first.step") == LOGIN).select(
        "person",
        start.alias("started_at"),
        end.alias("ended_at"),
        (col("n_rows") - has_logout.cast("int")).alias("n_logins"),
        interval_to_seconds(end - start).alias("shift_s"),
    )


def time_in_state(events: DataFrame) -> DataFrame:
    """Sum the seconds spent available and on break per person and calendar day."""
    slices = _state_slices(events, _MINUTES_PER_DAY)

    def sum_state_seconds(state: str) -> Column:
        total_duration = F.sum(when(col("state") == state, col("length")))
        return zeroifnull(interval_to_seconds(total_duration)).alias(f"{state}_s")

    by_day = slices.groupBy("person", to_date("slot_start").alias("work_date"))
    return by_day.agg(sum_state_seconds("available"), sum_state_seconds("paused"))


def state_at_pickup(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Look up the state of each session's first agent at pickup time with an as-of join."""
    pickups = sessions.dropna(subset=["primeiro_agente", PICKED_UP_AT]).select(
        *SESSION_KEY,
        clean_label("primeiro_agente").alias("person"),
        col(PICKED_UP_AT).alias("at"),
    )
    return as_of_join(
        pickups, _state_changes(events), "person", "at", MAX_INACTIVITY
    ).selectExpr(
        *SESSION_KEY,
        "person AS agent",
        "at AS picked_up_at",
        "coalesce(as_of.state, 'unknown') AS agent_state",
        "as_of.at AS state_since",
    )


def staffing(
    sessions: DataFrame, events: DataFrame, slot_minutes: int = 30
) -> DataFrame:
    """Aggregate available staff and queued sessions per time slot, omitting slots with neither."""
    available = _state_slices(events, slot_minutes).filter("state = 'available'")
    supply = available.groupBy("slot_start").agg(
        interval_to_seconds(F.sum("length")).alias("available_s"),
        count_distinct("person").alias("n_people"),
    )
    queued = sessions.dropna(subset=[STARTED_AT, "tempo_fila"])
    slot_start = floor_minutes(col(STARTED_AT), slot_minutes).alias("slot_start")
    demand = queued.groupBy(slot_start).agg(count("*").alias("n_queued"))
    slots = supply.join(demand, "slot_start", "full").fillna(0)
    sessions_per_staff_hour = try_divide(col("n_queued") * 3600, "available_s")
    return slots.withColumn("sessions_per_staff_hour", sessions_per_staff_hour)


def agent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's shifts, tolerating duplicate logins and missing logouts."""
    return shifts(EVENTS.read(spark, data_dir))


def agent_state_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds each person spent available and on break per day."""
    return time_in_state(EVENTS.read(spark, data_dir))


def pickup_agent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's state at each pickup, to detect pickups while on break or offline."""
    return state_at_pickup(SESSIONS.read(spark, data_dir), EVENTS.read(spark, data_dir))


def staffing_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staffing with newly queued sessions per half hour, to find understaffed periods."""
    return staffing(SESSIONS.read(spark, data_dir), EVENTS.read(spark, data_dir))

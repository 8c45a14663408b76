"""Data quality checks on the target tables, since the loads copy values without checking them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofweek,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    median,
    sequence,
    split,
    struct,
    to_date,
    when,
)

from daybook.functions.forms import DURATION, list_items
from daybook.functions.text import quoted
from daybook.layouts import EVENT_BATCH, EVENT_COLUMNS, SESSION_DURATIONS, SESSION_KEY
from daybook.operators.keyed import lookup_join, filter_non_null_keys
from daybook.sources.parquet import EVENTS, SESSIONS
from daybook.sources.workspace import Run

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def _session_rule_violations() -> dict[str, Column]:
    """Map each rule to its violation predicate. Comparisons with null are not violations."""
    duration_checks = array(
        *(DURATION.accepts(col(name)) for name in SESSION_DURATIONS.values())
    )
    return {
        "key_missing": expr(
            "trim(nvl(protocolo, '')) = '' OR trim(nvl(fila, '')) = ''"
        ),
        "key_repeated": isnotnull("key_rows"),
        "message_total": expr(
            """total_de_mensagens != CAST(total_de_mensagens_do_cliente AS DECIMAL(20))
               + total_de_mensagens_do_agente + total_de_mensagens_do_bot"""
        ),
        "queue_count": col("total_de_filas") != array_size(list_items(col("filas"))),
        "agent_count": col("total_agentes") != array_size(list_items(col("agentes"))),
        "session_order": expr("fim_atendimento < primeira_mensagem_do_cliente"),
        "human_order": expr("fim_do_atendimento_humano < inicio_do_atendimento_humano"),
        "duration_form": array_contains(duration_checks, False),
        "rating_range": expr("nota NOT BETWEEN 1 AND 5"),
    }


def check_sessions(sessions: DataFrame, run: Run) -> DataFrame:
    """Write sessions that violate any rule to ``broken_rows`` and count violations per rule."""
    rules = _session_rule_violations()
    sessions_by_key = filter_non_null_keys(sessions, SESSION_KEY).groupBy(SESSION_KEY)
    duplicate_keys = sessions_by_key.agg(count("*").alias("key_rows")).filter(
        "key_rows > 1"
    )
    violated_rules = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    validated = lookup_join(sessions, duplicate_keys, SESSION_KEY).withColumn(
        "broken_rules", violated_rules
    )
    invalid = validated.filter("broken_rules != ''").drop("key_rows")
    invalid = run.save(
        "broken_rows", invalid.withColumn("broken_rules", split("broken_rules", ","))
    )
    violation_counts = invalid.agg(
        *(count_if(array_contains("broken_rules", name)).alias(name) for name in rules)
    )
    n_rows = sessions.select(count("*")).scalar()
    return violation_counts.unpivot([], None, "rule_name", "n_broken").withColumn(
        "n_rows", n_rows
    )


def stray_events(events: DataFrame) -> DataFrame:
    """Count events whose timestamp is null or outside their query date, by date and kind."""
    day_offset = datediff(to_date("data_hora"), "data_consulta")
    kind = (
        when(day_offset < 0, "earlier")
        .when(day_offset > 0, "later")
        .otherwise("no_time")
    )
    mismatch_counts = (
        events.filter(~day_offset.eqNullSafe(0)).groupBy(EVENT_COLUMNS).count()
    )
    return mismatch_counts.groupBy("data_consulta", kind.alias("kind")).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct"),
        count_distinct("user_id").alias("n_users"),
        F.max(F.abs(day_offset)).alias("max_days_off"),
    )


def unusual_days(events: DataFrame, min_usual_rows: int = 5) -> DataFrame:
    """Flag days with at most a quarter, or at least twice, the user's median for that weekday."""
    first_day = events.select(F.min("data_consulta")).scalar()
    last_day = events.select(F.max("data_consulta")).scalar()
    # Aggregating first limits each user's map to one entry per day, regardless of event volume.
    volumes = map_from_entries(collect_list(struct("data_consulta", "count")))
    user_volumes = (
        events.groupBy(EVENT_BATCH)
        .count()
        .groupBy("user_id")
        .agg(volumes.alias("volumes"))
    )
    daily_counts = (
        user_volumes.withColumn("days", sequence(first_day, last_day))
        .withColumn("data_consulta", explode_outer("days"))
        .selectExpr(*EVENT_BATCH, "coalesce(volumes[data_consulta], 0) AS n_rows")
    )
    weekday_window = Window.partitionBy("user_id", dayofweek("data_consulta"))
    finding = expr("""CASE WHEN n_rows * 4 <= usual_rows THEN 'low'
                WHEN n_rows >= usual_rows * 2 THEN 'high' END""")
    return (
        daily_counts.withColumn("usual_rows", median("n_rows").over(weekday_window))
        .withColumn("finding", finding)
        .filter((col("usual_rows") >= min_usual_rows) & isnotnull("finding"))
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one scan."""
    projections, profiles = [], []
    for index, (name, data_type) in enumerate(df.dtypes):
        column = quoted(name)
        hash_col = f"hash_{index}"
        length_col = f"chars_{index}"
        projections += [
            # HLL sketches support few types and ignore empty strings, so hash each value first.
            f"IF({column} IS NULL, NULL, xxhash64({column})) AS {hash_col}",
            f"length({column if data_type == 'string' else 'NULL'}) AS {length_col}",
        ]
        sketch = hll_sketch_agg(hash_col, _HLL_PRECISION_BITS)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                expr("count(*) AS n_rows"),
                expr(f"count(*) - count({hash_col}) AS n_null"),
                F.max(length_col).alias("max_chars"),
                hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    stats = df.selectExpr(projections).agg(array(*profiles).alias("profiles"))
    return stats.select(lit(table_name).alias("table_name"), inline("profiles"))


def sessions_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored sessions that violate each rule on keys, totals, times and ratings."""
    return check_sessions(
        SESSIONS.read(spark, data_dir), Run.fresh(spark, "check-sessions")
    )


def stray_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that date-range deletes would miss or incorrectly remove."""
    return stray_events(EVENTS.read(spark, data_dir))


def lost_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose event volume suggests silent data loss or a duplicate load."""
    return unusual_days(EVENTS.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both target tables to help choose types, widths and keys."""
    profiles = (
        profile_columns(t.read(spark, data_dir), t.name) for t in (SESSIONS, EVENTS)
    )
    return reduce(DataFrame.union, profiles)

"""Pre-merge checks on the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daybook.layouts import SESSION_KEY
from daybook.operators.merge import Upsert, value_changes
from daybook.sources.parquet import SESSIONS, STAGING


def judge_repeated_keys(sessions: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each duplicate staging key by whether it would abort a sync or insert duplicates."""
    outcome = (
        when(col("n_conflicts") > 0, "abort")
        .when(col("n_target") == 0, "duplicate_insert")
        .otherwise("harmless")
    )
    return (
        Upsert(SESSION_KEY)
        .repeated_keys(sessions, staged)
        .withColumn("verdict", outcome)
    )


def staged_changes(sessions: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the distinct old and new values of each changed column in matched sessions."""
    return value_changes(sessions, staged, SESSION_KEY)


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the staging table with their merge outcomes."""
    return judge_repeated_keys(
        SESSIONS.read(spark, data_dir), STAGING.read(spark, data_dir)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff between staged and stored sessions."""
    return staged_changes(SESSIONS.read(spark, data_dir), STAGING.read(spark, data_dir))

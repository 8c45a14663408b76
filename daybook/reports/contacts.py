"""Customer contact activity and identity resolution reports built from sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    when,
)

from daybook.functions.sessions import STARTED_AT, has_known_contact, session_date
from daybook.functions.text import label_or_none
from daybook.operators.graph import connected_components
from daybook.operators.keyed import lookup_join
from daybook.operators.ordered import Timeline
from daybook.sources.parquet import SESSIONS
from daybook.sources.workspace import materialize

# A sketch of 2^14 hashes is exact up to that many contacts, and has a standard error of 0.8% above.
_HLL_LG_CONFIG_K = 14


def repeat_rate(
    sessions: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the daily share of tickets whose contact opened another within the given interval."""
    identified = sessions.filter(has_known_contact()).dropna(
        subset=["protocolo", STARTED_AT]
    )
    tickets = identified.groupBy("id_contato", "protocolo").agg(
        F.min(STARTED_AT).alias("start")
    )
    ticket_starts = tickets.groupBy("id_contato", "start").count()
    timeline = Timeline(["id_contato"], ["start"], to_date("start"))
    with_next_start = timeline.with_next(ticket_starts, col("start"), "next_start")
    has_repeat = col("next_start") - col("start") <= lit(within)
    daily_counts = with_next_start.groupBy(to_date("start").alias("visit_date")).agg(
        F.sum("count").alias("n_visits"),
        F.sum(when(has_repeat, col("count")).otherwise(0)).alias("n_repeated"),
    )
    return daily_counts.withColumn("repeat_rate", col("n_repeated") / col("n_visits"))


def active_contacts(
    sessions: DataFrame, spans: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct contacts per channel and day over trailing windows of ``spans`` days.

    Daily sketches are built once and then merged. Theta sketches keep the smallest hashes, so,
    unlike HyperLogLog, their estimates don't depend on row order or duplicates.
    """
    identified = sessions.filter(has_known_contact() & isnotnull(STARTED_AT))
    daily = identified.groupBy(
        label_or_none("canal").alias("channel"), session_date()
    ).agg(
        count("*").alias("n_sessions"),
        theta_sketch_agg("id_contato", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    window = Window.partitionBy("channel").orderBy(unix_date("session_date"))
    union = theta_union_agg("sketch", _HLL_LG_CONFIG_K)
    estimates = {
        f"contacts_{span}d": theta_sketch_estimate(
            union.over(window.rangeBetween(1 - span, 0))
        )
        for span in spans
    }
    return daily.withColumns(estimates).drop("sketch")


def frequent_contacts(sessions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the contact IDs that account for at least ``min_share`` of the sessions with an ID.

    The first pass finds candidates with a fixed-size Misra-Gries summary, which has no false
    negatives. The second pass counts only those candidates, which avoids shuffling all IDs.
    """
    ids = sessions.filter("id_contato != ''").select("id_contato")
    candidates = ids.stat.freqItems(["id_contato"], min_share / 2).first()[0]
    candidate_id = when(col("id_contato").isin(candidates), col("id_contato"))
    counts = ids.groupBy(candidate_id.alias("id_contato")).agg(
        count("*").alias("approx_sessions")
    )
    # An unpartitioned window is safe: one row per candidate remains, plus one for all other IDs.
    with_total = counts.withColumn(
        "n_total", F.sum("approx_sessions").over(Window.partitionBy())
    )
    is_frequent = col("approx_sessions") / col("n_total") >= min_share
    return with_total.filter(isnotnull("id_contato") & is_frequent)


def identity_clusters(
    sessions: DataFrame, max_contacts_per_address: int = 20
) -> DataFrame:
    """Cluster contact IDs that are transitively linked by shared source addresses.

    Addresses over ``max_contacts_per_address`` are treated as shared gateways and create no links.
    """
    identified = sessions.filter(has_known_contact())
    pairs = materialize(
        identified.groupBy("origem", "id_contato").count(), "address-uses"
    )
    addresses = (
        pairs.filter("origem != ''")
        .groupBy("origem")
        .agg(count("*").alias("n_contacts"))
    )
    linking_addresses = addresses.filter(
        col("n_contacts").between(2, max_contacts_per_address)
    )
    # Filter out gateways before collect_list so that list size is bounded by the limit.
    groups = lookup_join(pairs, linking_addresses, ["origem"], "left_semi").groupBy(
        "origem"
    )
    components = connected_components(
        groups.agg(collect_list("id_contato").alias("members"))
    )

    contacts = pairs.groupBy(col("id_contato").alias("node")).agg(
        F.sum("count").alias("count")
    )
    labelled = contacts.join(components, "node", "left")
    with_singletons = labelled.withColumn("component", coalesce("component", "node"))
    members = materialize(with_singletons, "cluster-members")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("n_contacts"),
        F.sum("count").alias("n_sessions"),
    )
    return lookup_join(members, clusters, ["component"], "inner").selectExpr(
        "node AS id_contato", "cluster_id", "n_contacts", "n_sessions"
    )


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of tickets whose contact opened another within seven days."""
    return repeat_rate(SESSIONS.read(spark, data_dir))


def approx_active_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct contacts per day and over the trailing 7 and 30 days."""
    return active_contacts(SESSIONS.read(spark, data_dir))


def approx_frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter contact IDs by session share, such as probes and placeholders."""
    return frequent_contacts(SESSIONS.read(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each contact ID to a cluster of IDs that likely belong to the same customer."""
    return identity_clusters(SESSIONS.read(spark, data_dir))

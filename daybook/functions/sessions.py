"""Session column expressions shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_date

from daybook.functions.forms import DURATION
from daybook.layouts import SESSION_DURATIONS

STARTED_AT = "primeira_mensagem_do_cliente"
ENDED_AT = "fim_atendimento"
PICKED_UP_AT = "inicio_do_atendimento_humano"

# Placeholder contact ID that the service assigns to all unidentified visitors.
ANONYMOUS_CONTACT = "anonimo"


def session_date() -> Column:
    return to_date(STARTED_AT).alias("session_date")


def duration(measure: str) -> Column:
    """Parse one of ``SESSION_DURATIONS`` to seconds as ``<measure>_s``; null if unparseable."""
    return DURATION.parse(col(SESSION_DURATIONS[measure])).alias(f"{measure}_s")


def valid_rating() -> Column:
    """Return the customer rating if it is between 1 and 5, otherwise null."""
    return expr("IF(nota BETWEEN 1 AND 5, nota, NULL)")


def has_known_contact() -> Column:
    return ~col("id_contato").isin("", ANONYMOUS_CONTACT)

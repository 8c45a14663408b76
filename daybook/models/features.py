"""Feature scaling shared by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log1p


def log1p_clamped(value: Column) -> Column:
    """Return ``log(1 + value)`` to reduce skew, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))

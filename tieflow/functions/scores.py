"""Column expressions for formatting and comparing floating-point scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance for treating scores as equal, since floating-point rounding depends on summation order.
TIE_TOLERANCE = 1e-9

_JACKSON_NUMBERS = "com.fasterxml.jackson.core.io.NumberOutput"


def format_score(score: Column) -> Column:
    """Return the shortest string that round-trips to the same double, such as ``12.0``, ``1.25E7`` or ``NaN``.

    Casting to string produces extra digits on Java 17 (``1.9999999999999998E23`` for ``2.0E23``), so this calls the
    exact formatter in the Jackson library bundled with Spark.
    """
    return F.java_method(
        F.lit(_JACKSON_NUMBERS), F.lit("toString"), score.cast("double"), F.lit(True)
    )


def score_bucket(score: Column) -> Column:
    """Return the log-scale bucket index of a positive score, using a bucket width of ``TIE_TOLERANCE``."""
    return F.rint(F.log(score) / TIE_TOLERANCE).cast("bigint")


def is_tied_with(score: Column, higher_score: Column) -> Column:
    """Return whether ``score`` is within the relative tolerance of ``higher_score``, which must be at least as high."""
    return score >= higher_score * (1 - TIE_TOLERANCE)

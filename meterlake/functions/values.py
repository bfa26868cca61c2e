"""Helper expressions for scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number, so it is unsafe in comparisons."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join, with 0."""
    return F.coalesce(count, F.lit(0))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so predicate pushdown cannot copy it into filters."""
    return F.explode(F.array(expr))

"""Null-safe sums for monetary amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def total(column: Column | str) -> Column:
    """Sum the non-null values of a column, returning 0 for an all-null group."""
    return coalesce(F.sum(column), lit(0))


def total_if(condition: Column, value: Column) -> Column:
    """Return the null-safe sum of `value` over the rows matching `condition`."""
    return total(when(condition, value))

"""Aggregates of whole numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str, where: Column | None = None) -> Column:
    """Sum of a bigint column as a decimal, which huge values do not overflow.

    With ``where``, only rows that meet it count. Cast it with ``try_cast("bigint")`` for a total that is null where it does
    not fit.
    """
    value = F.col(column).cast("decimal(19,0)")
    return F.sum(value if where is None else F.when(where, value))

"""Deterministic survivor selection: keep one row per group.

Keeping the first row of a group is a top-1-per-group window. Spark plans
``row_number() == 1`` with a partial ``WindowGroupLimit`` before the shuffle, so a
hot group is cut to one row per map partition before anything is exchanged; a key
holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.functions.hashing import as_column

_ROW_NUMBER = "__hv_row_number"


def ascending(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending order, NULLs last; strings compare by code point (UTF-8 byte order)."""
    return [as_column(c).asc_nulls_last() for c in columns]


def descending(columns: Sequence[str | Column]) -> list[Column]:
    """Descending order, NULLs last."""
    return [as_column(c).desc_nulls_last() for c in columns]


def keep_first(
    df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """One row per ``partition_by`` group: the first under ``order_by``.

    ``order_by`` must make the survivor unique when ties matter; callers end it with
    the payload columns so the choice never depends on input order.
    """
    window = Window.partitionBy(*[as_column(c) for c in partition_by]).orderBy(*order_by)
    return (
        df.withColumn(_ROW_NUMBER, F.row_number().over(window))
        .where(F.col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )

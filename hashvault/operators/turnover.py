"""How many business keys a source gains and loses, estimated from stored summaries.

A theta sketch stands for the set of keys of one day and has a bounded size. Sketches are
united and subtracted, so any two periods can be compared without the raw rows. Uniting a day
with itself changes nothing: a day may be summarised again when more of its rows have landed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.operators.checks import _sketchable, _stack
from hashvault.sources.landing import LANDED_AT

# 2**14 sampled keys a sketch: a standard error below 1% of the keys in either period.
SKETCH_SIZE = 14


def daily_key_sketches(sources: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """SOURCE_NAME, COLUMN_NAME, DAY and KEYS, a sketch of the column's non-NULL values in the
    rows landed on that day. Text is taken as it is. One pass over each source."""
    parts = []
    for name, keys in columns.items():
        df = sources[name]
        sketches = [F.theta_sketch_agg(_sketchable(df, key), SKETCH_SIZE).alias(key) for key in keys]
        days = df.groupBy(F.to_date(LANDED_AT).alias("DAY")).agg(*sketches)
        pairs = F.explode(F.array(*[F.struct(F.lit(key).alias("COLUMN_NAME"), F.col(key).alias("KEYS")) for key in keys]))
        parts.append(days.select("DAY", pairs.alias("p")).select(F.lit(name).alias("SOURCE_NAME"), "p.COLUMN_NAME", "DAY", "p.KEYS"))
    return _stack(parts)


def _number(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def _without(keys: Column, other: Column) -> Column:
    """How many of the keys are not among the others; a missing sketch has none."""
    return _number(F.when(other.isNull(), keys).otherwise(F.theta_difference(keys, other)))


def compare_periods(sketches: DataFrame, first: Column, second: Column) -> DataFrame:
    """KEYS_BEFORE, KEYS, NEW_KEYS and LOST_KEYS of every source column for two periods, which
    are conditions on DAY."""
    unite = lambda period: F.theta_union_agg(F.when(period, F.col("KEYS")), SKETCH_SIZE)
    both = sketches.groupBy("SOURCE_NAME", "COLUMN_NAME").agg(unite(first).alias("a"), unite(second).alias("b"))
    a, b = F.col("a"), F.col("b")
    numbers = [_number(a).alias("KEYS_BEFORE"), _number(b).alias("KEYS"), _without(b, a).alias("NEW_KEYS"), _without(a, b).alias("LOST_KEYS")]
    return both.select("SOURCE_NAME", "COLUMN_NAME", *numbers)


def monthly_turnover(sketches: DataFrame) -> DataFrame:
    """SOURCE_NAME, COLUMN_NAME, MONTH, KEYS, NEW_KEYS and LOST_KEYS for every month from a
    source's first to its last, each compared with the month before."""
    column = ["SOURCE_NAME", "COLUMN_NAME"]
    found = sketches.groupBy(*column, F.trunc("DAY", "month").alias("MONTH")).agg(F.theta_union_agg("KEYS", SKETCH_SIZE).alias("now"))
    calendar = found.groupBy(*column).agg(F.explode(F.sequence(F.min("MONTH"), F.max("MONTH"), F.expr("INTERVAL 1 MONTH"))).alias("MONTH"))
    months = calendar.join(found, [*column, "MONTH"], "left")
    months = months.withColumn("before", F.lag("now").over(Window.partitionBy(*column).orderBy("MONTH")))
    now, before = F.col("now"), F.col("before")
    return months.select(*column, "MONTH", _number(now).alias("KEYS"), _without(now, before).alias("NEW_KEYS"), _without(before, now).alias("LOST_KEYS"))

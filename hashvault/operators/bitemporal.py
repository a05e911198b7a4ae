"""History on two time axes: what held on a day, and what was known of it at any moment.

Rows say from which day on a state holds and when they arrived. A row that arrives late
changes the past as it is known from then on, and never what was known before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bitemporal(df: DataFrame, keys: Sequence[str], state: str, valid: str, known: str) -> DataFrame:
    """The keys, ``state``, VALID_FROM, VALID_TO, KNOWN_FROM and KNOWN_TO.

    On a day the state of the row with the latest ``valid`` date up to it holds; of several
    such rows the one with the latest ``known`` time counts, then the one with the greatest
    state. Each row of the result is a longest run of days with one state and an unbroken
    period in which it was known with these bounds. Open ends are NULL, ends don't belong to
    their period. Rows without a date or time are left out; repeated rows change nothing.

    All steps work on one partitioning by key. A key costs the number of its changes times the
    number of its dates, which the calendar bounds.
    """
    key = [F.col(c) for c in keys]
    rows = df.where(F.col(valid).isNotNull() & F.col(known).isNotNull()).groupBy(*keys, F.col(valid).alias("v"), F.col(known).alias("k")).agg(F.max(state).alias("s"))
    rows = rows.repartition(*keys)

    # What each date said, from one moment of change to the next.
    per_date = Window.partitionBy(*keys, "v").orderBy("k")
    changed = F.lag(F.struct("s")).over(per_date)
    said = rows.withColumn("before", changed).where(F.col("before").isNull() | ~F.col("before.s").eqNullSafe(F.col("s"))).drop("before")
    said = said.withColumn("until", F.lead("k").over(per_date))

    # All that was known after each change, with the neighbouring date's equal state merged.
    in_time = Window.partitionBy(*keys).orderBy("t")
    moments = said.select(*keys, F.col("k").alias("t")).distinct()
    moments = moments.withColumns({"n": F.row_number().over(in_time), "next": F.lead("t").over(in_time)})
    moments = moments.select(*[F.col(c).alias(f"of_{c}") for c in keys], "t", "n", "next")
    alive = (F.col("k") <= F.col("t")) & (F.col("until").isNull() | (F.col("t") < F.col("until")))
    for c in keys:
        alive = alive & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    line = said.join(moments, alive).select(*keys, "t", "n", "next", "v", "s")
    per_moment = Window.partitionBy(*keys, "n").orderBy("v")
    runs = line.withColumn("before", F.lag(F.struct("s")).over(per_moment)).where(F.col("before").isNull() | ~F.col("before.s").eqNullSafe(F.col("s")))
    runs = runs.withColumn("v_to", F.lead("v").over(per_moment))

    # A stretch stays the same while it is in every list.
    stretch = Window.partitionBy(*keys, "v", "v_to", "s").orderBy("n")
    periods = runs.withColumn("period", F.col("n") - F.row_number().over(stretch)).groupBy(*keys, "v", "v_to", "s", "period")
    found = periods.agg(F.min("t").alias("KNOWN_FROM"), F.max_by("next", "n").alias("KNOWN_TO"))
    return found.select(*key, F.col("s").alias(state), F.col("v").alias("VALID_FROM"), F.col("v_to").alias("VALID_TO"), "KNOWN_FROM", "KNOWN_TO")

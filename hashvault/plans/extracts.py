"""Business keys that vanish from their source, found by comparing full extracts.

Hubs never lose a row. Beside them ``KEY_STATUS`` records when a key was first missing from an
extract and when it came back. Keys are compared by hash range: of each range a count and a
checksum are kept, and only ranges in which these differ are read and joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_columns
from hashvault.plans.build import source_for
from hashvault.plans.spec import EntitySpec
from hashvault.plans.store import VaultStore

KEY_STATUS, RANGE_DIGESTS = "KEY_STATUS", "_key_range_digests"
PRESENT, DELETED = "PRESENT", "DELETED"

# A range is all hashes with the same first digits: 65,536 of them.
RANGE_DIGITS = 4
# So many unequal ranges are read one by one; with more, most row groups hold one anyway.
PUSHED_RANGES = 64

_ROW = ["TABLE_NAME", "ROW_KEY"]


def _range(key: str | Column = "ROW_KEY") -> Column:
    return F.substring(key, 1, RANGE_DIGITS)


def extract_keys(specs: Sequence[EntitySpec], extract: Mapping[str, DataFrame], algorithm: str = "MD5") -> DataFrame:
    """TABLE_NAME and ROW_KEY of every hub row that the extract would give."""
    found = None
    for spec in specs:
        if spec.kind != "hub":
            raise ValueError(f"{spec.name}: only hub keys can vanish")
        rows = source_for(spec, extract).select(*spec.keys).dropna().distinct()
        part = rows.select(F.lit(spec.name).alias("TABLE_NAME"), hash_columns(spec.keys, algorithm).alias("ROW_KEY")).distinct()
        found = part if found is None else found.unionByName(part)
    return found


def _digests(keys: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64("ROW_KEY").cast("decimal(38,0)")).alias("CHECKSUM")
    return keys.groupBy("TABLE_NAME", _range().alias("RANGE")).agg(F.count("*").alias("KEYS"), checksum)


def _last(table: DataFrame, by: str) -> DataFrame:
    return table.where(F.col(by) == table.agg(F.max(by).alias("last")).first()["last"])


def record_extract(
    specs: Sequence[EntitySpec], extract: Mapping[str, DataFrame], store: VaultStore, day: dt.date, algorithm: str = "MD5"
) -> DataFrame:
    """Extends the status table by what has changed with the extract of ``day`` and returns it:
    TABLE_NAME, ROW_KEY, STATUS and STATUS_FROM.

    A key gets a row when it is first seen, when it is missing after having been there, and
    when it returns. Extracts come in order of their day; one that isn't later than the last
    recorded one is skipped. If recording stops half-way it can be repeated.
    """
    if store.exists(RANGE_DIGESTS):
        digests = store.read(RANGE_DIGESTS)
        if digests.agg(F.max("EXTRACT_DAY")).first()[0] >= day:
            return store.read(KEY_STATUS)
    keys = extract_keys(specs, extract, algorithm).checkpoint()
    now = _digests(keys).checkpoint()
    changed = now.select("TABLE_NAME", "RANGE")
    if store.exists(RANGE_DIGESTS):
        before = _last(digests, "EXTRACT_DAY").drop("EXTRACT_DAY").where("KEYS > 0")
        changed = now.exceptAll(before).union(before.exceptAll(now)).select("TABLE_NAME", "RANGE").distinct()
    changed = changed.checkpoint()

    there = keys
    if store.exists(KEY_STATUS):
        status = store.read(KEY_STATUS)
        few = [row["RANGE"] for row in changed.select("RANGE").distinct().limit(PUSHED_RANGES + 1).collect()]
        if len(few) <= PUSHED_RANGES:
            # Stored rows are sorted by key, so these limits leave out row groups.
            inside = F.lit(False)
            for digits in few:
                inside = inside | F.col("ROW_KEY").between(digits, digits + "g")
            status = status.where(inside)
        in_range = lambda df: df.withColumn("RANGE", _range()).join(F.broadcast(changed), ["TABLE_NAME", "RANGE"], "left_semi").drop("RANGE")
        last = in_range(status).groupBy(*_ROW).agg(F.max_by("STATUS", "STATUS_FROM").alias("was"))
        both = in_range(keys).withColumn("now", F.lit(PRESENT)).join(last, _ROW, "full_outer")
        both = both.withColumn("STATUS", F.coalesce("now", F.lit(DELETED)))
        there = both.where(~F.col("STATUS").eqNullSafe(F.col("was"))).select(*_ROW, "STATUS")
    else:
        there = keys.withColumn("STATUS", F.lit(PRESENT))
    changes = there.withColumn("STATUS_FROM", F.lit(day)).checkpoint()
    store.append(changes.repartitionByRange("ROW_KEY").sortWithinPartitions("ROW_KEY"), KEY_STATUS)
    # An extract without any key is recorded too.
    empty = store.spark.range(1).select(F.lit("").alias("TABLE_NAME"), F.lit("").alias("RANGE"), F.lit(0).cast("long").alias("KEYS"), F.lit(0).cast("decimal(38,0)").alias("CHECKSUM"))
    store.append(now.union(empty).withColumn("EXTRACT_DAY", F.lit(day)), RANGE_DIGESTS)
    return store.read(KEY_STATUS)

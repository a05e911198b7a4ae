"""Checks and reports over raw sources and vault tables.

Every check is one aggregation per table with map-side partial aggregation, so a
report costs one pass over each table however large or skewed it is; the small
per-table results are stacked with a bag union. Nothing is collected to the
driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashvault.functions.hashing import as_column, packed


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def not_null_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[tuple[str, str]]
) -> DataFrame:
    """One row per (table, column) test: TEST_NAME, TABLE_NAME, COLUMN_NAME, FAILURES, STATUS.

    FAILURES counts rows whose column is NULL (duplicates counted; empty strings are
    not NULL). An empty table passes with 0. All tests of a table share one scan.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in tests:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        counts = tables[table].agg(
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(columns)]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"c{i}").alias("FAILURES"))
                        for i, c in enumerate(columns)
                    ]
                )
            ).alias("t")
        ).select("t.*")
        parts.append(
            stacked.select(
                F.concat(F.lit(f"not_null_{table}_"), F.col("COLUMN_NAME")).alias("TEST_NAME"),
                F.lit(table).alias("TABLE_NAME"),
                "COLUMN_NAME",
                F.col("FAILURES").cast("bigint").alias("FAILURES"),
                _status(F.col("FAILURES")).alias("STATUS"),
            )
        )
    return _stack(parts)


def failing_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows that fail a not-null test on ``column``, unchanged, duplicates kept."""
    return df.where(F.col(column).isNull())


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str = "TABLE_NAME", count_col: str = "ROWS"
) -> DataFrame:
    """One labelled row count per table; an empty table still has its row with 0.

    Each count is a global aggregate (never grouped by the label, which would give an
    empty table no row).
    """
    return _stack(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(
                F.lit(name).alias(name_col), count_col
            )
            for name, df in tables.items()
        ]
    )


def source_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: SOURCE_NAME, ROW_COUNT, COLUMN_NAMES (stored order), HAS_ROWS."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("ROW_COUNT")).select(
                F.lit(name).alias("SOURCE_NAME"),
                "ROW_COUNT",
                F.array(*[F.lit(c) for c in df.columns]).alias("COLUMN_NAMES"),
                (F.col("ROW_COUNT") > 0).alias("HAS_ROWS"),
            )
            for name, df in tables.items()
        ]
    )


def unique_key_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: ROWS, DISTINCT_KEYS, DUPLICATE_KEYS and STATUS for its unique key.

    ``tables`` maps a name to ``(table, key columns)``. One grouped count per table;
    partial aggregation keeps a hot key from reaching one task whole.
    """
    parts = []
    for name, (df, key) in tables.items():
        texts = [c for c in key if isinstance(df.schema[c].dataType, T.StringType)]
        per_key = df.groupBy(*[packed(c) if c in texts else F.col(c) for c in key]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ROWS"),
                F.count(F.lit(1)).cast("bigint").alias("DISTINCT_KEYS"),
                F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("DUPLICATE_KEYS"),
            ).select(
                F.lit(name).alias("TABLE_NAME"),
                "ROWS",
                "DISTINCT_KEYS",
                "DUPLICATE_KEYS",
                _status(F.col("DUPLICATE_KEYS")).alias("STATUS"),
            )
        )
    return _stack(parts)


def orphan_report(
    checks: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]],
) -> DataFrame:
    """Hash keys that point at no hub row; counted, never removed.

    Each check is ``(table name, table, column, hub name, hub, hub hash column)``.
    ORPHANS is the number of distinct values of the column absent from the hub.
    The distinct values are collapsed before the anti-join, so a hot key is one row.
    """
    parts = []
    for table_name, table, column, hub_name, hub_df, hub_col in checks:
        values = table.select(packed(column).alias("k")).where(F.col("k").isNotNull()).distinct()
        known = hub_df.select(packed(hub_col).alias("k"))
        orphans = values.join(known, "k", "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("ORPHANS")).select(
                F.lit(table_name).alias("TABLE_NAME"),
                F.lit(column).alias("COLUMN_NAME"),
                F.lit(hub_name).alias("HUB_NAME"),
                "ORPHANS",
            )
        )
    return _stack(parts)


def freshness(
    tables: Mapping[str, DataFrame],
    target_lag_hours: Mapping[str, int],
    as_of: str | dt.datetime,
    load_col: str = "LOAD_TS",
) -> DataFrame:
    """Latest load time per table against its target lag.

    STALE is true when the table has no load time (it is empty) or its latest load
    time is earlier than ``as_of`` minus the target lag.
    """
    as_of_text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    as_of_col = F.lit(as_of_text).cast("timestamp_ntz")
    parts = []
    for name, df in tables.items():
        lag = int(target_lag_hours[name])
        parts.append(
            df.agg(F.max(load_col).alias("LAST_LOAD_TS")).select(
                F.lit(name).alias("TABLE_NAME"),
                F.col("LAST_LOAD_TS").cast("timestamp_ntz").alias("LAST_LOAD_TS"),
                F.lit(lag).cast("int").alias("TARGET_LAG_HOURS"),
                (
                    F.col("LAST_LOAD_TS").isNull()
                    | (F.col("LAST_LOAD_TS") < as_of_col - F.make_dt_interval(hours=F.lit(lag)))
                ).alias("STALE"),
            )
        )
    return _stack(parts)


def hash_collisions(
    df: DataFrame,
    table_name: str,
    value_cols: Sequence[str],
    *,
    group_hash: Column,
    hashdiff: Column | None = None,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Hash values that stand for two or more distinct value tuples.

    ``group_hash`` (and ``hashdiff`` for satellites) identify the stored row; the
    distinct tuples of ``value_cols`` behind each are counted, NULL and '' apart.
    ``inputs`` names every column the hash expressions read: the distinct tuples of
    those and ``value_cols`` are taken first (map-side combine), so each digest is
    computed once per distinct tuple instead of once per row. Tuples are deduplicated
    again after hashing, so only distinct (hash, values) tuples reach the count.
    """
    hd = hashdiff if hashdiff is not None else F.lit(None).cast("string")
    source = df
    if inputs:
        source = df.select(*dict.fromkeys([*inputs, *value_cols])).distinct()
    tuples = source.select(
        group_hash.alias("ROW_KEY"), hd.alias("HASHDIFF"), *[F.col(c) for c in value_cols]
    ).distinct()
    return (
        tuples.groupBy("ROW_KEY", "HASHDIFF")
        .agg(F.count(F.lit(1)).cast("bigint").alias("VARIANTS"))
        .where(F.col("VARIANTS") > 1)
        .select(F.lit(table_name).alias("TABLE_NAME"), "ROW_KEY", "HASHDIFF", "VARIANTS")
    )


# Leading and trailing Unicode white space (Java regex with Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalize_key(col: str | Column) -> Column:
    """A text key with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(as_column(col), _EDGE_SPACE, ""))


def key_variants(df: DataFrame, column: str) -> DataFrame:
    """Stored text keys that differ only in case or surrounding white space.

    One row per distinct stored value whose normalised form is shared with another
    distinct value: NORMALIZED_KEY, the value, ROWS carrying it. Rows are counted
    per distinct value first (partial aggregation), so the window below only sees
    one row per distinct value.
    """
    per_value = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("ROWS"))
        .withColumn("NORMALIZED_KEY", normalize_key(column))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("NORMALIZED_KEY"))
    return (
        per_value.withColumn("__variants", shared)
        .where(F.col("__variants") > 1)
        .select("NORMALIZED_KEY", column, "ROWS")
    )


def sketch_size(rsd: float) -> int:
    """``lgConfigK`` of an HLL sketch whose relative standard error is at most ``rsd``.

    The error of an HLL sketch with 2^k registers is about 1.04 / sqrt(2^k).
    """
    if not 0 < rsd < 1:
        raise ValueError("rsd must be in (0, 1)")
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def _sketchable(df: DataFrame, column: str) -> Column:
    """The column as a type the HLL sketch accepts (integers, strings and bytes as they are)."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(column)
    return F.col(column).cast("string")


def approx_distinct_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-NULL values per key column (HLL sketches).

    ``tables`` maps a source name to ``(table, columns)``; one pass per source.
    ``rsd`` is the target relative standard error of the estimate. Each task builds
    one small fixed-size sketch per column (strings hashed exactly, case and blanks
    included) and the sketches are merged, so nothing grows with the data.
    """
    k = sketch_size(rsd)
    parts = []
    for name, (df, columns) in tables.items():
        est = df.agg(
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), k)).alias(f"c{i}")
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            est.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("SOURCE_NAME"),
                                F.lit(c).alias("COLUMN_NAME"),
                                F.col(f"c{i}").cast("double").alias("APPROX_KEYS"),
                            )
                            for i, c in enumerate(columns)
                        ]
                    )
                ).alias("t")
            ).select("t.*")
        )
    return _stack(parts)


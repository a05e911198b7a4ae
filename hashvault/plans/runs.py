"""Scheduled runs: load what landed since the last run, test the tables, log the run.

The run log in the vault folder holds a row per run and table, and with it the moment up to
which landed rows are loaded. Runs may follow one another at any distance. A run is logged
when all tables have its rows and were tested, so one that stopped is repeated as a whole by
the next call: rows that it had stored already are skipped, and still count as added, because
the size of each table is noted before the first attempt.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.functions.audit import load_time, load_time_text
from hashvault.operators.checks import not_null_tests
from hashvault.plans.refresh import apply_batch
from hashvault.plans.spec import EntitySpec
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import landed_before, landed_from

log = logging.getLogger(__name__)

RUN_LOG, START_LOG, TEST_LOG = "_run_log", "_run_start_log", "_test_log"


def last_run(store: VaultStore) -> str | None:
    """The time of the last logged run."""
    if not store.exists(RUN_LOG):
        return None
    return store.read(RUN_LOG).agg(F.max("RUN_TS").cast("string")).first()[0]


def _row_counts(specs: Sequence[EntitySpec], store: VaultStore, run_ts: str) -> DataFrame:
    counts = None
    for spec in specs:
        rows = store.read(spec.name).agg(F.count("*")) if store.exists(spec.name) else store.spark.sql("SELECT 0L")
        part = rows.toDF("ROWS_STORED").select(load_time(run_ts).alias("RUN_TS"), F.lit(spec.name).alias("TABLE_NAME"), "ROWS_STORED")
        counts = part if counts is None else counts.unionByName(part)
    return counts.coalesce(1)


def scheduled_run(
    specs: Sequence[EntitySpec],
    sources: Mapping[str, DataFrame],
    store: VaultStore,
    run_ts: str | dt.datetime,
    *,
    loaded_until: str | dt.datetime | None = None,
    all_landed: bool = False,
    overlap: dt.timedelta = dt.timedelta(),
    tests: Sequence[tuple[str, str]] = (),
    algorithm: str = "MD5",
) -> DataFrame:
    """Appends the keys and states that landed from the last run to ``run_ts``.

    They get ``run_ts`` as LOAD_TS; stored rows never change. A vault without a run log was
    filled up to ``loaded_until`` (None: it is empty). ``all_landed`` also takes rows with a
    later LANDED_AT. ``overlap`` reads rows again that landed so shortly before the last run
    that it may have missed them. A run that isn't later than the last one does nothing.

    ``tests`` names (table, column) pairs that must not be NULL; results go to the test log
    and failures also to the Python log. Returns the run log: RUN_TS, TABLE_NAME, ROWS_ADDED
    and ROWS_STORED, the table's rows after the run.
    """
    stamp, last = load_time_text(run_ts), last_run(store)
    if last is not None and dt.datetime.fromisoformat(last) >= dt.datetime.fromisoformat(stamp):
        return store.read(RUN_LOG)
    since = last or (loaded_until and load_time_text(loaded_until))
    if since:
        moment = dt.datetime.fromisoformat(since) - overlap
        sources = {name: landed_from(df, moment) for name, df in sources.items()}
    if not all_landed:
        sources = {name: landed_before(df, stamp) for name, df in sources.items()}

    now = load_time(stamp)
    if not store.exists(START_LOG) or store.read(START_LOG).where(F.col("RUN_TS") == now).isEmpty():
        store.append(_row_counts(specs, store, stamp), START_LOG)
    apply_batch(specs, sources, store, load_ts=stamp, algorithm=algorithm)
    if tests:
        tables = store.tables({table for table, _ in tests})
        results = not_null_tests(tables, tests).select(now.alias("RUN_TS"), "*").coalesce(1)
        store.append(results, TEST_LOG)
        for row in store.read(TEST_LOG).where((F.col("RUN_TS") == now) & (F.col("STATUS") == "FAIL")).collect():
            log.error("%s failed after the run of %s: %d rows", row["TEST_NAME"], stamp, row["FAILURES"])
    before = store.read(START_LOG).where(F.col("RUN_TS") == now).select("TABLE_NAME", F.col("ROWS_STORED").alias("BEFORE"))
    counts = _row_counts(specs, store, stamp).join(F.broadcast(before), "TABLE_NAME")
    store.append(counts.select("RUN_TS", "TABLE_NAME", (F.col("ROWS_STORED") - F.col("BEFORE")).alias("ROWS_ADDED"), "ROWS_STORED"), RUN_LOG)
    return store.read(RUN_LOG)

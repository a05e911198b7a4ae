"""Keeping stored vault tables current: full, selective and incremental refresh.

* **Full refresh** rebuilds each table from the current source and replaces what
  was stored, so keys and states whose source rows are gone disappear.
* **Selective refresh** is a full refresh of the tables picked by name or tag; the
  others are not touched.
* **Incremental refresh** applies landing batches to stored tables: each batch
  appends only the rows whose unique key (hub or link hash; parent hash with
  HASHDIFF) the table does not hold yet, found with a ``left_anti`` join against the
  stored key columns. Stored rows are never rewritten, so applying a batch twice
  appends nothing, and a run that stopped half-way through a batch can simply apply
  it again. For append-only sources this gives the same keys as a full build.

Daily batches are the calendar days of ``LANDED_AT``. A batch log in the vault
folder records each completed day; a later run applies every day the log lacks,
also one delivered after its successors. Pending days can be applied in passes of several days: inside a pass
each key is attributed to the earliest day that yields it (its survivor comes from
that day's rows and its ``LOAD_TS`` is midnight after that day), which is exactly
what applying the days one at a time would store, while a backlog costs one scan
of the target per pass instead of one per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashvault.functions.audit import load_time_names
from hashvault.functions.hashing import DIGEST_HEX_LENGTH, normalize_algorithm
from hashvault.plans.build import build_entity, row_keys, source_for, vault_row_keys
from hashvault.plans.spec import EntitySpec
from hashvault.plans.store import DEFAULT_THREADS, VaultStore, run_concurrently
from hashvault.sources.landing import LANDED_AT, LANDED_DATE, landed_on

BATCH_LOG = "_batch_log"
BATCH_DAY = "__hv_batch_day"


# ----------------------------------------------------------------------------- full


def _built(
    spec: EntitySpec, source: DataFrame, store: VaultStore, *, replace: bool = False, **options
) -> tuple[DataFrame, int]:
    """The table of ``spec`` with its rows placed for the buckets it is stored in, and how many
    these are; 0 for a table without buckets."""
    table = build_entity(spec, source, **options)
    buckets = store.buckets_for(table, None if replace else spec.name, spec.unique_key)
    return (build_entity(spec, source, buckets=buckets, **options) if buckets else table), buckets


def _add(new: DataFrame, spec: EntitySpec, store: VaultStore, buckets: int) -> None:
    """Stores rows that :func:`_built` has placed."""
    if store.exists(spec.name):
        store.append(new, spec.name, spec.unique_key, by_bucket=True)
    else:
        store.write(new, spec.name, spec.unique_key, placed=buckets)


def refresh_full(
    specs: Sequence[EntitySpec],
    sources: Mapping[str, DataFrame],
    store: VaultStore,
    *,
    load_ts=None,
    algorithm: str = "MD5",
    threads: int = DEFAULT_THREADS,
) -> list[str]:
    """Rebuild every spec from ``sources`` and replace its stored table."""

    def one(spec: EntitySpec):
        source = source_for(spec, sources)
        table, buckets = _built(spec, source, store, replace=True, load_ts=load_ts, algorithm=algorithm)
        store.write(table, spec.name, spec.unique_key, placed=buckets)

    run_concurrently({s.name: (lambda s=s: one(s)) for s in specs}, threads)
    return [s.name for s in specs]


def select_specs(
    specs: Iterable[EntitySpec], names: Iterable[str] = (), tags: Iterable[str] = ()
) -> list[EntitySpec]:
    """Specs whose name is in ``names`` or that carry a tag in ``tags`` (exact match)."""
    names, tags = set(names), set(tags)
    return [s for s in specs if s.name in names or tags.intersection(s.tags)]


def refresh_selected(
    specs: Sequence[EntitySpec],
    sources: Mapping[str, DataFrame],
    store: VaultStore,
    *,
    names: Iterable[str] = (),
    tags: Iterable[str] = (),
    load_ts=None,
    algorithm: str = "MD5",
    threads: int = DEFAULT_THREADS,
) -> list[str]:
    """Full refresh of the selected tables only; returns the names rewritten."""
    chosen = select_specs(specs, names, tags)
    if not chosen:
        raise ValueError(f"no table matches names={sorted(names)} tags={sorted(tags)}")
    return refresh_full(chosen, sources, store, load_ts=load_ts, algorithm=algorithm, threads=threads)


def stored_row_keys(specs: Sequence[EntitySpec], store: VaultStore) -> DataFrame:
    """``(TABLE_NAME, ROW_KEY, HASHDIFF)`` of every stored row of the given tables."""
    return vault_row_keys(specs, store.tables([s.name for s in specs]))


# ---------------------------------------------------------------------- incremental


def missing_rows(spec: EntitySpec, candidates: DataFrame, store: VaultStore, algorithm: str = "MD5") -> DataFrame:
    """Candidate rows whose unique key the stored table lacks.

    A table stored with another hash algorithm is rejected: it would take every row as new.

    Only the stored key columns are read. The join strategy is left to adaptive
    execution, which broadcasts the stored keys only when their measured size is
    under the broadcast threshold; otherwise a bucketed store is read bucket by
    bucket, where candidates placed by bucket meet it without another shuffle, and a
    plain one is shuffled too.
    """
    if not store.exists(spec.name):
        return candidates
    expected = DIGEST_HEX_LENGTH[normalize_algorithm(algorithm)]
    if store.digest_length(spec.name, spec.key_hash) not in (None, expected):
        raise ValueError(f"{spec.name} is not stored with {algorithm} hashes; migrate the vault or change the setting")
    stored = store.read_keys(spec.name, spec.unique_key)
    return candidates.join(stored, list(spec.unique_key), "left_anti")


def apply_batch(
    specs: Sequence[EntitySpec],
    batch: Mapping[str, DataFrame],
    store: VaultStore,
    *,
    load_ts=None,
    algorithm: str = "MD5",
    threads: int = DEFAULT_THREADS,
    report: bool = False,
) -> DataFrame | None:
    """Append to each stored table the rows of ``batch`` it lacks.

    With ``report`` the appended rows are returned as ``(TABLE_NAME, ROW_KEY,
    HASHDIFF)``. They are checkpointed to the shared checkpoint folder before they are
    appended, so the report is what was written, not a re-evaluation against the
    grown table.
    """
    appended: dict[str, DataFrame] = {}

    def one(spec: EntitySpec):
        built, buckets = _built(spec, source_for(spec, batch), store, load_ts=load_ts, algorithm=algorithm)
        new = missing_rows(spec, built, store, algorithm)
        if report:
            new = new.checkpoint(eager=True)
            appended[spec.name] = new
        _add(new, spec, store, buckets)

    run_concurrently({s.name: (lambda s=s: one(s)) for s in specs}, threads)
    if report:
        return vault_row_keys(specs, appended)
    return None


def _midnight_after(day_col) -> F.Column:
    return F.date_add(day_col, 1).cast("timestamp_ntz")


def apply_days(
    specs: Sequence[EntitySpec],
    sources: Mapping[str, DataFrame],
    store: VaultStore,
    first_day: dt.date,
    last_day: dt.date,
    *,
    algorithm: str = "MD5",
    threads: int = DEFAULT_THREADS,
) -> None:
    """Apply the daily batches ``first_day`` .. ``last_day`` in one pass.

    Each key is attributed to the earliest day in the pass that yields it: its
    survivor is taken from that day's rows and its load time is midnight after that
    day. Keys already stored are skipped, so the pass can be repeated safely.
    """

    def one(spec: EntitySpec):
        rows = landed_on(source_for(spec, sources), first_day, last_day).withColumn(
            BATCH_DAY, F.to_date(F.col(LANDED_AT))
        )
        built, buckets = _built(spec, rows, store, algorithm=algorithm, earliest=BATCH_DAY)
        loaded = {name: _midnight_after(F.col(BATCH_DAY)) for name in load_time_names(spec.style)}
        stamped = built.withColumns(loaded).drop(BATCH_DAY)
        _add(missing_rows(spec, stamped, store, algorithm), spec, store, buckets)

    run_concurrently({s.name: (lambda s=s: one(s)) for s in specs}, threads)


def landing_days(sources: Iterable[DataFrame], until: dt.date | None = None) -> list[dt.date]:
    """Calendar days on which any of the sources received rows, oldest first.

    The list is bounded by the calendar span of the landing zone, not by its size. A
    source partitioned by landing day gives its days from the partition column, so
    no column data is read.
    """
    days = None
    for df in sources:
        day = F.col(LANDED_DATE) if LANDED_DATE in df.columns else F.to_date(F.col(LANDED_AT))
        d = df.select(day.alias("DAY")).where(F.col("DAY").isNotNull())
        days = d if days is None else days.unionByName(d)
    if days is None:
        return []
    if until is not None:
        days = days.where(F.col("DAY") <= F.lit(until))
    return [r["DAY"] for r in days.distinct().orderBy("DAY").collect()]


_LOG_SCHEMA = T.StructType(
    [T.StructField("BATCH_DAY", T.DateType()), T.StructField("COMPLETED_AT", T.TimestampNTZType())]
)


def completed_days(store: VaultStore) -> set[dt.date]:
    if not store.exists(BATCH_LOG):
        return set()
    return {r["BATCH_DAY"] for r in store.read(BATCH_LOG).select("BATCH_DAY").distinct().collect()}


def _log_days(store: VaultStore, days: Sequence[dt.date]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(d, now) for d in days]
    store.append(store.spark.createDataFrame(rows, _LOG_SCHEMA), BATCH_LOG)


def refresh_incremental(
    specs: Sequence[EntitySpec],
    sources: Mapping[str, DataFrame],
    store: VaultStore,
    *,
    until: dt.date | None = None,
    days_per_pass: int = 1,
    algorithm: str = "MD5",
    threads: int = DEFAULT_THREADS,
) -> list[dt.date]:
    """Apply every daily landing batch the batch log lacks, oldest first.

    Days are recorded only after all tables have received them. The newest recorded day
    is applied again, because rows may have landed after the run that recorded it; keys
    already stored are skipped. ``until`` stops after that day. Tables for which nothing
    has landed are created empty. Returns the days recorded in this run.
    """
    if days_per_pass < 1:
        raise ValueError("days_per_pass must be at least 1")
    used = [sources[t] for t in sorted({s.source_table for s in specs})]
    done = completed_days(store)
    newest = max(done, default=None)
    # A pass reads all days from its first to its last, so recorded days end it.
    passes: list[list[dt.date]] = [[]]
    for day in landing_days(used, until):
        if day in done and day != newest:
            passes.append([])
        elif len(passes[-1]) == days_per_pass:
            passes.append([day])
        else:
            passes[-1].append(day)
    applied = []
    for chunk in filter(None, passes):
        apply_days(specs, sources, store, chunk[0], chunk[-1], algorithm=algorithm, threads=threads)
        if new := [day for day in chunk if day not in done]:
            _log_days(store, new)
            applied.extend(new)
    if missing := [s for s in specs if not store.exists(s.name)]:
        before_all = dt.date(1900, 1, 1)
        apply_days(missing, sources, store, before_all, before_all, algorithm=algorithm, threads=threads)
    return applied


def stored_row_keys_with_load(specs: Sequence[EntitySpec], store: VaultStore) -> DataFrame:
    """``(TABLE_NAME, ROW_KEY, HASHDIFF, LOAD_TS)`` of every stored row."""
    parts = [row_keys(s, store.read(s.name), ["LOAD_TS"]) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


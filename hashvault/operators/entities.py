"""Hub, link and satellite operators: raw rows in, vault rows out.

Each operator keeps the rows whose own key columns are all non-NULL, hashes them,
keeps one row per hash and appends the audit columns last, so the audit literals
are never shuffled. Other columns never filter: a link keeps keys that have no row
in their hub, and a row without an order id still feeds a store hub.

Deduplication strategy:

* The raw columns a table needs are deduplicated first with ``distinct()``. That is
  a hash aggregate with map-side combine, so repeated lines, re-sent rows and hot
  keys are collapsed before the exchange, and every digest is computed once per
  distinct tuple instead of once per raw row.
* When distinct key tuples can never share a hash text (see
  :func:`hashvault.functions.hashing.text_is_injective`) that is all a hub or link
  needs: one shuffle per table.
* Otherwise (satellite payloads, multi-column text keys) one row per hash survives
  through a top-1-per-group window over the already distinct tuples, whose partial
  limit also runs before its exchange. The survivor is the smallest tuple by the
  given order, NULLs last, so the result never depends on input order.
* Of a satellite's tuples only those go through that window whose text may be that of
  another tuple, which takes a text that is NULL, empty or holds the separator. The others
  are unique once they are distinct, so their hashes are never shuffled.

With ``buckets`` the rows are also placed for a table with that many buckets on its unique
key. They are placed before they are hashed, because the raw columns are much smaller than
the digests, which don't compress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashvault.functions.audit import audit_columns, audit_names
from hashvault.functions.hashing import hash_columns, text_is_ambiguous, text_is_injective
from hashvault.functions.ordering import ascending, keep_first

GENERATED_NAMES = ("LOAD_TS", "RECORD_SOURCE", "HASHDIFF")


def _non_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _check_inputs(df: DataFrame, columns: Sequence[str], style: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the source {df.columns}")
    generated = set(GENERATED_NAMES) | set(audit_names(style))
    bad = [c for c in columns if c.upper() in generated or c.upper().startswith("HK_")]
    if bad:
        raise ValueError(f"columns {bad} clash with generated vault column names")


def _placed(df: DataFrame, buckets: int | None, *hashes: Column) -> DataFrame:
    return df.repartition(buckets, *hashes) if buckets else df


def hub(
    df: DataFrame,
    keys: Sequence[str],
    *,
    hash_name: str,
    record_source: str,
    load_ts=None,
    algorithm: str = "MD5",
    style: str = "vault",
    earliest: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct non-NULL business key: hash key, keys, audit columns.

    With ``earliest`` (a column name) each key keeps the smallest value of that
    column among its rows, output just before the audit columns; incremental
    refresh uses it to attribute a key to the first batch that yields it.
    """
    keys = list(keys)
    _check_inputs(df, keys, style)
    keyed = _distinct_keys(df, keys, hash_name, algorithm, earliest, buckets)
    extra = [earliest] if earliest else []
    return keyed.select(hash_name, *keys, *extra, *audit_columns(record_source, load_ts, style))


def _distinct_keys(
    df: DataFrame, keys: list[str], hash_name: str, algorithm: str, earliest: str | None, buckets: int | None
) -> DataFrame:
    """One row per key hash, with the hash added (and the smallest ``earliest``)."""
    extra = [earliest] if earliest else []
    rows = df.where(_non_null(keys)).select(*keys, *extra)
    if earliest:
        rows = rows.groupBy(*keys).agg(F.min(earliest).alias(earliest))
    else:
        rows = rows.distinct()
    key_hash = hash_columns(keys, algorithm)
    keyed = _placed(rows, buckets, key_hash).withColumn(hash_name, key_hash)
    if text_is_injective(df.schema, keys, non_null=True):
        return keyed
    return keep_first(keyed, [hash_name], ascending(extra + keys))


def default_hub_hash_name(key: str) -> str:
    """Hub hash name used inside links: ``HK_H_`` plus the key without ``_ID`` or ``_KEY``."""
    base = key
    for suffix in ("_ID", "_KEY"):
        if base.upper().endswith(suffix):
            base = base[: -len(suffix)]
            break
    return f"HK_H_{base}"


def link(
    df: DataFrame,
    keys: Sequence[str],
    *,
    hash_name: str,
    hub_hash_names: Sequence[str] | None = None,
    record_source: str,
    load_ts=None,
    algorithm: str = "MD5",
    style: str = "vault",
    earliest: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct key combination with every key non-NULL.

    Output: link hash over the keys (not over the hub hashes), one hub hash per key,
    the keys, audit columns.
    """
    keys = list(keys)
    if len(keys) < 2:
        raise ValueError("a link needs at least two keys")
    hub_hash_names = list(hub_hash_names or [default_hub_hash_name(k) for k in keys])
    if len(hub_hash_names) != len(keys):
        raise ValueError("one hub hash name per link key is needed")
    _check_inputs(df, keys, style)
    keyed = _distinct_keys(df, keys, hash_name, algorithm, earliest, buckets)
    hub_hashes = [hash_columns([k], algorithm).alias(n) for k, n in zip(keys, hub_hash_names)]
    extra = [earliest] if earliest else []
    return keyed.select(
        hash_name, *hub_hashes, *keys, *extra, *audit_columns(record_source, load_ts, style)
    )


def satellite(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    *,
    hash_name: str,
    record_source: str,
    load_ts=None,
    algorithm: str = "MD5",
    order_by: Sequence[str] = (),
    carry: Sequence[str] = (),
    style: str = "vault",
    hashdiff_name: str = "HASHDIFF",
    earliest: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct (parent hash, hashdiff) among rows with non-NULL keys.

    Output: parent hash, hashdiff, payload columns, ``carry`` columns, audit columns.
    A state is kept once however often it recurs (A, B, A gives two rows); an
    all-NULL payload is a state like any other. When different payloads share a
    (hash, hashdiff) the survivor is the earliest by ``order_by`` (NULLs last), then
    the smallest payload by column order, NULLs last. ``carry`` columns come from the
    survivor row unhashed, for example the time a state was first seen. ``earliest``
    works as for :func:`hub`: it orders before everything else and is carried.
    """
    keys, payload, order_by, carry = list(keys), list(payload), list(order_by), list(carry)
    if earliest:
        order_by = [earliest] + [c for c in order_by if c != earliest]
        carry = carry + [earliest]
    if not payload:
        raise ValueError("a satellite needs at least one payload column")
    _check_inputs(df, keys + payload, style)
    missing = [c for c in order_by + carry if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the source")
    wanted = list(dict.fromkeys(payload + order_by + carry))
    rows = df.where(_non_null(keys)).select(*dict.fromkeys(keys + wanted))
    hashes = {hash_name: hash_columns(keys, algorithm), hashdiff_name: hash_columns(payload, algorithm)}

    def first_per_hash(rows: DataFrame) -> DataFrame:
        return keep_first(rows, list(hashes.values()), ascending(order_by) + ascending(payload))

    state = list(dict.fromkeys(keys + payload))
    besides = [c for c in wanted if c not in state]
    ambiguous = text_is_ambiguous(df.schema, state)
    if ambiguous is None or len(besides) > 1 or not set(besides) <= set(order_by):
        survivors = first_per_hash(rows.distinct())
    else:
        clear = rows.where(~ambiguous)
        # The first row of a state is the one with the smallest value of the only other column.
        clear = clear.groupBy(*state).agg(*[F.min(c).alias(c) for c in besides]) if besides else clear.distinct()
        survivors = clear.unionByName(first_per_hash(rows.where(ambiguous)))
    survivors = _placed(survivors, buckets, *hashes.values()).select(*[h.alias(n) for n, h in hashes.items()], *wanted)
    return survivors.select(
        hash_name,
        hashdiff_name,
        *payload,
        *[c for c in carry if c not in payload],
        *audit_columns(record_source, load_ts, style),
    )

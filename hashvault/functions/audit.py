"""Audit columns stamped on every vault row.

Two styles exist. The vault style adds ``LOAD_TS`` and ``RECORD_SOURCE`` (the bare
source table name). The script style adds ``EFFECTIVE_TS`` and ``DWH_VALID_TS`` (both
the load time) and ``DSS_RECORD_SOURCE`` (the three-part source name).

The load time is one literal for the whole run, taken once, so every row and every
table of a run carries the same value even though Spark evaluates each action
separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VAULT_AUDIT = ("LOAD_TS", "RECORD_SOURCE")
SCRIPT_AUDIT = ("EFFECTIVE_TS", "DWH_VALID_TS", "DSS_RECORD_SOURCE")
STYLES = {"vault": VAULT_AUDIT, "script": SCRIPT_AUDIT}


def load_time_text(load_ts: str | dt.datetime | dt.date | None = None) -> str:
    """Normalise a load time to ``YYYY-MM-DD HH:MM:SS[.ffffff]``; None means now (UTC)."""
    if load_ts is None:
        load_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(load_ts, dt.datetime):
        if load_ts.tzinfo is not None:
            load_ts = load_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return load_ts.isoformat(sep=" ")
    if isinstance(load_ts, dt.date):
        return f"{load_ts.isoformat()} 00:00:00"
    return str(load_ts)


def load_time(load_ts: str | dt.datetime | dt.date | None = None) -> Column:
    """A ``timestamp_ntz`` literal for the load time (zone-free, so no session zone applies)."""
    return F.lit(load_time_text(load_ts)).cast("timestamp_ntz")


def audit_names(style: str) -> tuple[str, ...]:
    if style not in STYLES:
        raise ValueError(f"unknown audit style {style!r}; use 'vault' or 'script'")
    return STYLES[style]


def load_time_names(style: str) -> tuple[str, ...]:
    """The audit columns that hold the load time."""
    return audit_names(style)[:-1]


def audit_columns(record_source: str, load_ts=None, style: str = "vault") -> list[Column]:
    """The audit columns of a style, in output order."""
    ts = load_time(load_ts)
    if audit_names(style) == VAULT_AUDIT:
        return [ts.alias("LOAD_TS"), F.lit(record_source).alias("RECORD_SOURCE")]
    return [
        ts.alias("EFFECTIVE_TS"),
        ts.alias("DWH_VALID_TS"),
        F.lit(record_source).alias("DSS_RECORD_SOURCE"),
    ]


def stamp(df: DataFrame, record_source: str, load_ts=None, style: str = "vault") -> DataFrame:
    """Append the audit columns to every row of ``df``.

    A source that already holds a column of the same name is rejected: the audit
    columns are generated and must not shadow delivered data.
    """
    names = audit_names(style)
    clash = [c for c in df.columns if c.upper() in names]
    if clash:
        raise ValueError(f"source already has generated column(s) {clash}")
    return df.select("*", *audit_columns(record_source, load_ts, style))

"""Shared settings of the packaged jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hashvault.session import new_run_dir
from hashvault.sources.landing import LandingZone

# Load time stamped by the packaged vault jobs, one value for the whole run.
VAULT_LOAD_TS = "2024-06-01 00:00:00"

# Load time of the jobs over the shared demo tables (customers, orders, events).
DEMO_LOAD_TS = "2024-02-01 00:00:00"

SQL_DIR = Path(__file__).with_name("sql")

# Buckets of incrementally maintained vault tables (on their unique key); size so a
# bucket of the largest table stays within a few hundred megabytes.
VAULT_BUCKETS = 16


def landing(spark: SparkSession, landing_root: str) -> LandingZone:
    return LandingZone(spark, landing_root)


def raw_sources(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    """The three raw sources by table name, read with their declared schemas."""
    return landing(spark, landing_root).sources()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh vault folder for one run, under the cluster's shared folder."""
    return new_run_dir(spark, purpose)


def job_sql(name: str) -> str:
    """The plain-SQL statement of what a job returns, for cross-checking in tests."""
    return (SQL_DIR / f"{name}.sql").read_text()

"""Script-style customer tables: set up, create and verify them as one job each.

These jobs follow the hand-run setup scripts of a vault: check the source, create
the customer hub and satellite with script audit columns, and report counts. Their
side outputs (status line, table listing, satellite listing) are small reports of
one row per table; they are returned alongside the main result and logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hashvault.jobs.common import VAULT_LOAD_TS, landing, run_folder
from hashvault.operators import checks
from hashvault.plans import models
from hashvault.plans.build import build_entity
from hashvault.plans.store import VaultStore

log = logging.getLogger(__name__)

SCRIPT_TABLES = ("HUB_CUSTOMERS", "SAT_CUSTOMERS_DETAILS")


@dataclass
class ScriptRun:
    """Main result of a script job and its named side reports."""

    result: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _log_reports(reports: dict[str, DataFrame]) -> None:
    for name, df in reports.items():
        # Each report has one row per stored table, so it is small by construction.
        for row in df.collect():
            log.info("%s: %s", name, row.asDict())


def _store_customer_scripts(spark, landing_root, satellite_spec, purpose) -> VaultStore:
    zone = landing(spark, landing_root)
    customers = zone.read("RAW_CUSTOMERS")
    store = VaultStore(spark, run_folder(spark, purpose))
    store.write(build_entity(models.HUB_CUSTOMERS, customers, load_ts=VAULT_LOAD_TS), "HUB_CUSTOMERS")
    store.write(build_entity(satellite_spec, customers, load_ts=VAULT_LOAD_TS), "SAT_CUSTOMERS_DETAILS")
    return store


def run_deploy(spark: SparkSession, landing_root: str) -> ScriptRun:
    """Check the customer source, create both script tables, report their counts."""
    source_check = checks.source_report({"RAW_CUSTOMERS": landing(spark, landing_root).read("RAW_CUSTOMERS")})
    _log_reports({"source check": source_check})
    store = _store_customer_scripts(spark, landing_root, models.SAT_CUSTOMERS_DETAILS, "deploy")
    summary = checks.row_counts(store.tables(SCRIPT_TABLES))
    return ScriptRun(summary, {"source check": source_check})


def deploy_customer_scripts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Row counts of the stored script-style customer hub and satellite after set-up."""
    return run_deploy(spark, landing_root).result


def run_create_satellite(spark: SparkSession, landing_root: str) -> ScriptRun:
    """Create the creation-date-ordered satellite (and the hub), then report counts."""
    # Each write replaces whatever the vault folder held under that name.
    store = _store_customer_scripts(
        spark, landing_root, models.SAT_CUSTOMERS_DETAILS_ORDERED, "create-satellite"
    )
    tables = store.tables(SCRIPT_TABLES)
    status = checks.row_counts({"SAT_CUSTOMERS_DETAILS created": tables["SAT_CUSTOMERS_DETAILS"]}, "STATUS", "ROW_COUNT")
    listing = checks.freshness(
        {"HUB_CUSTOMERS": tables["HUB_CUSTOMERS"], "SAT_CUSTOMERS_DETAILS": tables["SAT_CUSTOMERS_DETAILS"]},
        {"HUB_CUSTOMERS": 24, "SAT_CUSTOMERS_DETAILS": 24},
        VAULT_LOAD_TS,
        load_col="EFFECTIVE_TS",
    )
    reports = {"status": status, "stored tables": listing}
    _log_reports(reports)
    return ScriptRun(checks.row_counts(tables), reports)


def create_satellite_script(spark: SparkSession, landing_root: str) -> DataFrame:
    """Row counts after creating the creation-date-ordered customer satellite."""
    return run_create_satellite(spark, landing_root).result


def run_verify(spark: SparkSession, landing_root: str) -> ScriptRun:
    """List the stored hub keys with their source label, the satellite states, and counts."""
    store = _store_customer_scripts(spark, landing_root, models.SAT_CUSTOMERS_DETAILS, "verify")
    tables = store.tables(SCRIPT_TABLES)
    hub_listing = tables["HUB_CUSTOMERS"].select("HK_H_CUSTOMERS", "CUSTOMER_ID", "DSS_RECORD_SOURCE")
    sat_listing = tables["SAT_CUSTOMERS_DETAILS"].select(
        "HK_H_CUSTOMERS", "HASHDIFF", "FIRST_NAME", "LAST_NAME", "EMAIL", "CITY", "COUNTRY", "CREATED_DATE"
    )
    # The listing grows with the satellite, so it is stored beside the tables, not logged.
    store.write(sat_listing, "SAT_CUSTOMERS_DETAILS_LISTING")
    summary = checks.row_counts(tables)
    _log_reports({"summary": summary})
    return ScriptRun(hub_listing, {"satellite": store.read("SAT_CUSTOMERS_DETAILS_LISTING"), "summary": summary})


def verify_vault_scripts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stored customer hub keys with their source label (the verification listing)."""
    return run_verify(spark, landing_root).result


"""Jobs that build and store the raw vault, and the checks that run over it.

A build writes each table to the run's vault folder, replacing earlier content, and
the checks then read the stored tables back: that is what a scheduled run checks,
and it means no check recomputes a table from the sources.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hashvault.jobs.common import VAULT_LOAD_TS, landing, raw_sources, run_folder
from hashvault.operators import checks
from hashvault.plans import models
from hashvault.plans.build import build_entity, vault_row_keys
from hashvault.plans.refresh import refresh_full, stored_row_keys
from hashvault.plans.spec import EntitySpec, model_rows, rows_from_json, specs_from_rows, validate_rows
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import RAW_SOURCES, LandingZone

# JSON description of a vault of parts and vendors.
PART_MODEL = Path(__file__).with_name("part_model.json").read_text()

# The not-null tests declared on the vault tables.
VAULT_NOT_NULL_TESTS = [
    ("HUB_CUSTOMER", "CUSTOMER_ID"),
    ("HUB_ORDER", "ORDER_ID"),
    ("HUB_PRODUCT", "PRODUCT_ID"),
    ("LINK_ORDER_CUSTOMER", "ORDER_ID"),
    ("LINK_ORDER_CUSTOMER", "CUSTOMER_ID"),
    ("LINK_ORDER_PRODUCT", "ORDER_ID"),
    ("LINK_ORDER_PRODUCT", "PRODUCT_ID"),
]

# The key columns of the raw sources, tested before the vault drops NULL keys.
RAW_KEY_COLUMNS = [
    ("RAW_CUSTOMERS", "CUSTOMER_ID"),
    ("RAW_ORDERS", "ORDER_ID"),
    ("RAW_ORDERS", "CUSTOMER_ID"),
    ("RAW_ORDERS", "PRODUCT_ID"),
    ("RAW_ORDERS", "STORE_KEY"),
    ("RAW_PRODUCTS", "PRODUCT_ID"),
    ("RAW_PRODUCTS", "SUPPLIER_ID"),
]

# Link and satellite hash columns and the hub each must point into.
ORPHAN_CHECKS = [
    ("LINK_ORDER_CUSTOMER", "HK_H_ORDER", "HUB_ORDER"),
    ("LINK_ORDER_CUSTOMER", "HK_H_CUSTOMER", "HUB_CUSTOMER"),
    ("LINK_ORDER_PRODUCT", "HK_H_ORDER", "HUB_ORDER"),
    ("LINK_ORDER_PRODUCT", "HK_H_PRODUCT", "HUB_PRODUCT"),
    ("SAT_CUSTOMER_DETAILS", "HK_H_HUB_CUSTOMER", "HUB_CUSTOMER"),
    ("SAT_ORDER_DETAILS", "HK_H_HUB_ORDER", "HUB_ORDER"),
]


def store_raw_vault(spark: SparkSession, landing_root: str, purpose: str = "vault") -> VaultStore:
    """Build the nine raw-vault tables and store them in a fresh vault folder."""
    store = VaultStore(spark, run_folder(spark, purpose))
    refresh_full(models.RAW_VAULT, raw_sources(spark, landing_root), store, load_ts=VAULT_LOAD_TS)
    return store


def build_raw_vault(spark: SparkSession, landing_root: str) -> DataFrame:
    """Full build of the nine tables; returns the row keys of every stored row."""
    store = store_raw_vault(spark, landing_root, "build")
    return stored_row_keys(models.RAW_VAULT, store)


def model_validation(spark: SparkSession, landing_root: str) -> DataFrame:
    """Check the model description against the landing zone: one verdict per entity."""
    zone = landing(spark, landing_root)
    rows = model_rows(spark.read.parquet(f"{zone.root}/vault_entities.parquet"))
    verdicts = validate_rows(rows, zone.source_columns(r["SOURCE_TABLE"] for r in rows))
    schema = T.StructType(
        [
            T.StructField("ENTITY_NAME", T.StringType()),
            T.StructField("VALID", T.BooleanType()),
            T.StructField("PROBLEM", T.StringType()),
        ]
    )
    return spark.createDataFrame(verdicts, schema)


def build_model(zone: LandingZone, rows: list[dict], store: VaultStore, load_ts=VAULT_LOAD_TS) -> list[EntitySpec]:
    """Validate the rows of a model description, then build and store every entity they name.

    Sources are found in the landing zone by the names in the model, declared or not.
    """
    invalid = [(n, p) for n, ok, p in validate_rows(rows, zone.source_columns(r["SOURCE_TABLE"] for r in rows)) if not ok]
    if invalid:
        raise ValueError(f"model description is invalid: {invalid}")
    specs = specs_from_rows(rows)
    refresh_full(specs, zone.sources(sorted({s.source_table for s in specs})), store, load_ts=load_ts)
    return specs


def build_vault_from_model(spark: SparkSession, landing_root: str) -> DataFrame:
    """Build the vault that the model description table of the landing folder names."""
    zone, store = landing(spark, landing_root), VaultStore(spark, run_folder(spark, "model"))
    specs = build_model(zone, model_rows(spark.read.parquet(f"{zone.root}/vault_entities.parquet")), store)
    return stored_row_keys(specs, store)


def build_vault_from_json(spark: SparkSession, landing_root: str, model: str = PART_MODEL) -> DataFrame:
    """Build the vault that a JSON model description names; by default that of parts and
    vendors, over the part, supplier and line item sources."""
    zone, store = landing(spark, landing_root), VaultStore(spark, run_folder(spark, "json-model"))
    specs = build_model(zone, rows_from_json(model), store)
    return stored_row_keys(specs, store)


def materialize_hub_order(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store HUB_ORDER in the vault folder, replacing earlier content; read it back."""
    store = VaultStore(spark, run_folder(spark, "materialize"))
    source = landing(spark, landing_root).read("RAW_ORDERS")
    table = build_entity(models.HUB_ORDER, source, load_ts=VAULT_LOAD_TS)
    store.write(table, "HUB_ORDER")
    store.write(table, "HUB_ORDER")
    return store.read("HUB_ORDER")


def vault_row_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Labelled row count of each stored vault table."""
    store = store_raw_vault(spark, landing_root, "counts")
    return checks.row_counts(store.tables([s.name for s in models.RAW_VAULT]))


def vault_unique_keys(spark: SparkSession, landing_root: str) -> DataFrame:
    """Uniqueness of each stored vault table on its key."""
    store = store_raw_vault(spark, landing_root, "unique")
    return checks.unique_key_report(
        {s.name: (store.read(s.name), list(s.unique_key)) for s in models.RAW_VAULT}
    )


def vault_orphans(spark: SparkSession, landing_root: str) -> DataFrame:
    """Link and satellite hash keys that point at no row of their hub."""
    store = store_raw_vault(spark, landing_root, "orphans")
    return checks.orphan_report(
        [
            (
                table,
                store.read(table),
                column,
                hub,
                store.read(hub),
                models.BY_NAME[hub].key_hash,
            )
            for table, column, hub in ORPHAN_CHECKS
        ]
    )


def vault_not_null_tests(spark: SparkSession, landing_root: str) -> DataFrame:
    """The seven declared not-null tests over the stored vault tables."""
    store = store_raw_vault(spark, landing_root, "tests")
    tables = store.tables({t for t, _ in VAULT_NOT_NULL_TESTS})
    return checks.not_null_tests(tables, VAULT_NOT_NULL_TESTS)


def raw_not_null_tests(spark: SparkSession, landing_root: str) -> DataFrame:
    """Not-null tests on the raw key columns, before the vault drops NULL keys."""
    return checks.not_null_tests(raw_sources(spark, landing_root), RAW_KEY_COLUMNS)


def orders_missing_product(spark: SparkSession, landing_root: str) -> DataFrame:
    """The raw order rows failing the product-key not-null test."""
    return checks.failing_rows(landing(spark, landing_root).read("RAW_ORDERS"), "PRODUCT_ID")


def source_checks(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each raw source's row count and stored column list; a missing source raises."""
    zone = landing(spark, landing_root)
    stored = {name: zone.stored_schema(name).fieldNames() for name in RAW_SOURCES}
    return checks.source_report({name: zone.read(name).select(*columns) for name, columns in stored.items()})


def built_row_keys(spark: SparkSession, landing_root: str) -> DataFrame:
    """Row keys of the nine tables built lazily, without storing them."""
    tables = {
        s.name: build_entity(
            s, landing(spark, landing_root).read(s.source_table), load_ts=VAULT_LOAD_TS
        )
        for s in models.RAW_VAULT
    }
    return vault_row_keys(models.RAW_VAULT, tables)


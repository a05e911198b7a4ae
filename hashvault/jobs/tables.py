"""Jobs that build one vault table, or one column-level primitive, over the landing zone.

Each job takes the Spark session and the landing folder and returns a lazy
DataFrame; nothing is stored. The nine raw-vault tables use the standard specs, the
script-style tables the script specs, all with the run's single load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.functions.audit import stamp
from hashvault.functions.hashing import hash_columns
from hashvault.functions.ordering import ascending, keep_first
from hashvault.jobs.common import DEMO_LOAD_TS, VAULT_LOAD_TS, landing
from hashvault.operators.entities import satellite
from hashvault.plans import models
from hashvault.plans.build import build_entity
from hashvault.plans.spec import EntitySpec
from hashvault.sources.landing import table_of

CUSTOMER_PAYLOAD = ["FIRST_NAME", "LAST_NAME", "CUSTOMER_EMAIL", "CITY", "COUNTRY"]


def build_table(
    spark: SparkSession, landing_root: str, spec: EntitySpec, algorithm: str = "MD5"
) -> DataFrame:
    source = landing(spark, landing_root).read(spec.source_table)
    return build_entity(spec, source, load_ts=VAULT_LOAD_TS, algorithm=algorithm)


def hub_customer(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_CUSTOMER: one row per distinct customer key."""
    return build_table(spark, landing_root, models.HUB_CUSTOMER)


def hub_order(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_ORDER: one row per distinct order key."""
    return build_table(spark, landing_root, models.HUB_ORDER)


def hub_product(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_PRODUCT: one row per distinct product key of the product source."""
    return build_table(spark, landing_root, models.HUB_PRODUCT)


def hub_store(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_STORE: one row per distinct store key text, case and blanks as stored."""
    return build_table(spark, landing_root, models.HUB_STORE)


def hub_supplier(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_SUPPLIER: one row per distinct supplier key of the product source."""
    return build_table(spark, landing_root, models.HUB_SUPPLIER)


def link_order_customer(spark: SparkSession, landing_root: str) -> DataFrame:
    """LINK_ORDER_CUSTOMER: one row per distinct (order, customer) pair."""
    return build_table(spark, landing_root, models.LINK_ORDER_CUSTOMER)


def link_order_product(spark: SparkSession, landing_root: str) -> DataFrame:
    """LINK_ORDER_PRODUCT: one row per distinct (order, product) pair."""
    return build_table(spark, landing_root, models.LINK_ORDER_PRODUCT)


def sat_customer_details(spark: SparkSession, landing_root: str) -> DataFrame:
    """SAT_CUSTOMER_DETAILS: every distinct descriptive state of each customer."""
    return build_table(spark, landing_root, models.SAT_CUSTOMER_DETAILS)


def sat_order_details(spark: SparkSession, landing_root: str) -> DataFrame:
    """SAT_ORDER_DETAILS: every distinct (date, total, state) of each order."""
    return build_table(spark, landing_root, models.SAT_ORDER_DETAILS)


def hub_order_sha1(spark: SparkSession, landing_root: str) -> DataFrame:
    """HUB_ORDER with the project-wide digest set to SHA-1."""
    return build_table(spark, landing_root, models.HUB_ORDER, algorithm="SHA1")


def sat_order_details_sha256(spark: SparkSession, landing_root: str) -> DataFrame:
    """SAT_ORDER_DETAILS with SHA-256 for both the hash key and the hashdiff."""
    return build_table(spark, landing_root, models.SAT_ORDER_DETAILS, algorithm="SHA256")


def hub_customers_script(spark: SparkSession, landing_root: str) -> DataFrame:
    """Script-style customer hub: hash key and the three script audit columns."""
    return build_table(spark, landing_root, models.HUB_CUSTOMERS)


def sat_customers_script(spark: SparkSession, landing_root: str) -> DataFrame:
    """Script-style customer satellite: six payload columns, mail column named EMAIL."""
    return build_table(spark, landing_root, models.SAT_CUSTOMERS_DETAILS)


def sat_customers_ordered(spark: SparkSession, landing_root: str) -> DataFrame:
    """Standalone customer satellite whose survivor has the earliest creation date."""
    return build_table(spark, landing_root, models.SAT_CUSTOMERS_DETAILS_ORDERED)


def order_customer_hash(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every order row with the two-column hash of (ORDER_ID, CUSTOMER_ID)."""
    orders = landing(spark, landing_root).read("RAW_ORDERS")
    return orders.select(
        "ORDER_ID", "CUSTOMER_ID", hash_columns(["ORDER_ID", "CUSTOMER_ID"]).alias("HK")
    )


def customer_hashdiff(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every customer row with the hashdiff over its six descriptive columns."""
    customers = landing(spark, landing_root).read("RAW_CUSTOMERS")
    return customers.select(
        "CUSTOMER_ID",
        "LANDED_AT",
        hash_columns(CUSTOMER_PAYLOAD + ["CREATED_DATE"]).alias("HASHDIFF"),
    )


def stamped_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every product row followed by the vault audit columns."""
    products = landing(spark, landing_root).read("RAW_PRODUCTS")
    return stamp(products, table_of(models.PRODUCTS), VAULT_LOAD_TS)


def stamped_products_script(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every product row followed by the script-style audit columns."""
    products = landing(spark, landing_root).read("RAW_PRODUCTS")
    return stamp(products, models.PRODUCTS, VAULT_LOAD_TS, style="script")


def first_customer_rows(spark: SparkSession, landing_root: str) -> DataFrame:
    """One row per customer key: the first delivered row, ties by payload."""
    customers = landing(spark, landing_root).read("RAW_CUSTOMERS")
    return keep_first(
        customers.where(F.col("CUSTOMER_ID").isNotNull()),
        ["CUSTOMER_ID"],
        ascending(["LANDED_AT", *CUSTOMER_PAYLOAD, "CREATED_DATE"]),
    )


def raw_orders_scan(spark: SparkSession, landing_root: str) -> DataFrame:
    """The raw orders source read by logical name with its declared schema."""
    return landing(spark, landing_root).source("LANDING", "RAW_ORDERS")


def preview_sat_order_details(spark: SparkSession, landing_root: str, rows: int = 10) -> DataFrame:
    """Ten rows of SAT_ORDER_DETAILS, the smallest by its unique key so a rerun repeats."""
    table = sat_order_details(spark, landing_root)
    return table.orderBy("HK_H_HUB_ORDER", "HASHDIFF").limit(rows)


def sat_events_ordered(spark: SparkSession, demo_root: str) -> DataFrame:
    """Satellite over the event stream: each user's distinct event types, first time seen.

    Key ``user_id``, payload ``event_type``; the survivor of a state is its earliest
    event and FIRST_TS is that event's time.
    """
    events = spark.read.parquet(f"{demo_root.rstrip('/')}/events.parquet").select(
        "user_id", F.col("event_type").alias("EVENT_TYPE"), F.col("ts").alias("FIRST_TS")
    )
    return satellite(
        events,
        ["user_id"],
        ["EVENT_TYPE"],
        hash_name="HK_H_USER",
        record_source="EVENTS",
        load_ts=DEMO_LOAD_TS,
        order_by=["FIRST_TS"],
        carry=["FIRST_TS"],
    )

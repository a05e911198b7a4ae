"""Analysis jobs over the landing zone and the vault.

Collision and key-variant findings, the vault joined back into business tables,
change-tracking and point-in-time views of the descriptive states, and sizing
figures (first arrival, daily growth, approximate key counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_columns
from hashvault.jobs.builds import store_raw_vault
from hashvault.jobs.common import VAULT_LOAD_TS, landing, raw_sources, run_folder
from hashvault.operators import checks, discovery, history, joins, turnover
from hashvault.plans import models
from hashvault.plans.build import build_entity, source_for
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import LANDED_AT, landed_until

CUSTOMER_PAYLOAD = ["FIRST_NAME", "LAST_NAME", "CUSTOMER_EMAIL", "CITY", "COUNTRY"]
ORDER_PAYLOAD = ["ORDER_DATE", "TOTAL_PRICE", "ORDER_STATE"]

# The point in time of the as-of customer view.
CUSTOMER_AS_OF = "2024-02-15 00:00:00"

# Hubs and the source each is built from, for first-arrival times.
HUBS = [
    models.HUB_CUSTOMER,
    models.HUB_ORDER,
    models.HUB_PRODUCT,
    models.HUB_STORE,
    models.HUB_SUPPLIER,
]

# Source key columns whose distinct counts size the hubs and links.
KEY_COLUMNS = {
    "RAW_CUSTOMERS": ["CUSTOMER_ID"],
    "RAW_ORDERS": ["ORDER_ID", "CUSTOMER_ID", "PRODUCT_ID", "STORE_KEY"],
    "RAW_PRODUCTS": ["PRODUCT_ID", "SUPPLIER_ID"],
}


def _stack(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vault_hash_collisions(spark: SparkSession, landing_root: str) -> DataFrame:
    """Hub and satellite hashes that stand for more than one distinct value tuple."""
    sources = raw_sources(spark, landing_root)
    parts = []
    for spec in models.RAW_VAULT:
        if spec.kind == "link":
            continue
        src = source_for(spec, sources)
        for c in spec.keys:
            src = src.where(F.col(c).isNotNull())
        if spec.kind == "hub":
            parts.append(
                checks.hash_collisions(
                    src, spec.name, list(spec.keys),
                    group_hash=hash_columns(list(spec.keys)),
                    inputs=list(spec.keys),
                )
            )
        else:
            parts.append(
                checks.hash_collisions(
                    src, spec.name, list(spec.payload),
                    group_hash=hash_columns(list(spec.keys)),
                    hashdiff=hash_columns(list(spec.payload)),
                    inputs=list(spec.keys) + list(spec.payload),
                )
            )
    return _stack(parts)


def store_key_variants(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store keys that differ only in case or surrounding white space."""
    return checks.key_variants(landing(spark, landing_root).read("RAW_ORDERS"), "STORE_KEY")


def orders_wide(spark: SparkSession, landing_root: str) -> DataFrame:
    """Order-customer links joined to every stored state of their order."""
    store = store_raw_vault(spark, landing_root, "wide")
    return joins.orders_wide(
        store.read("LINK_ORDER_CUSTOMER"), store.read("SAT_ORDER_DETAILS"), store.read("HUB_CUSTOMER")
    )


def product_order_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per product: linked orders in the vault and whether the product hub knows it."""
    store = store_raw_vault(spark, landing_root, "products")
    return joins.product_order_counts(store.read("LINK_ORDER_PRODUCT"), store.read("HUB_PRODUCT"))


def customer_changes(spark: SparkSession, landing_root: str) -> DataFrame:
    """Change-tracking customer satellite: every change of state in landing order."""
    customers = landing(spark, landing_root).read("RAW_CUSTOMERS").where(
        F.col("CUSTOMER_ID").isNotNull()
    )
    hashed = customers.select(
        hash_columns(["CUSTOMER_ID"]).alias("HK_H_HUB_CUSTOMER"),
        hash_columns(CUSTOMER_PAYLOAD).alias("HASHDIFF"),
        F.col(LANDED_AT).alias("EFFECTIVE_FROM"),
        *CUSTOMER_PAYLOAD,
    )
    changes = history.change_log(
        hashed, ["HK_H_HUB_CUSTOMER"], "HASHDIFF", "EFFECTIVE_FROM", CUSTOMER_PAYLOAD
    )
    return changes.select("HK_H_HUB_CUSTOMER", "HASHDIFF", "EFFECTIVE_FROM", *CUSTOMER_PAYLOAD)


def order_state_timeline(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each order's states with validity intervals, from deliveries in landing order."""
    orders = landing(spark, landing_root).read("RAW_ORDERS").where(F.col("ORDER_ID").isNotNull())
    hashed = orders.select(
        "ORDER_ID", hash_columns(ORDER_PAYLOAD).alias("HASHDIFF"), *ORDER_PAYLOAD, LANDED_AT
    )
    changes = history.change_log(hashed, ["ORDER_ID"], "HASHDIFF", LANDED_AT, ORDER_PAYLOAD)
    timed = history.timeline(changes, ["ORDER_ID"], LANDED_AT, "HASHDIFF")
    return timed.select(
        "ORDER_ID", "HASHDIFF", *ORDER_PAYLOAD, "VALID_FROM", "VALID_TO", "IS_CURRENT"
    )


def order_state_monthly(spark: SparkSession, landing_root: str) -> DataFrame:
    """Point-in-time table: each order's state as known at the start of every month.

    Built from the order state timeline; snapshots run to the last landing time.
    """
    timeline = order_state_timeline(spark, landing_root)
    orders = landing(spark, landing_root).read("RAW_ORDERS")
    horizon = orders.agg(F.max(LANDED_AT).cast("string")).first()[0]
    if horizon is None:
        return timeline.select("ORDER_ID", F.lit(None).cast("timestamp_ntz").alias("SNAPSHOT_TS"), "HASHDIFF", *ORDER_PAYLOAD).limit(0)
    snaps = history.monthly_snapshots(timeline, "VALID_FROM", "VALID_TO", horizon)
    return snaps.select("ORDER_ID", "SNAPSHOT_TS", "HASHDIFF", *ORDER_PAYLOAD)


def _latest_customers(customers: DataFrame) -> DataFrame:
    hashed = customers.where(F.col("CUSTOMER_ID").isNotNull()).withColumn(
        "HASHDIFF", hash_columns(CUSTOMER_PAYLOAD)
    )
    return history.latest_per_key(
        hashed,
        ["CUSTOMER_ID"],
        LANDED_AT,
        newest_first=["HASHDIFF"],
        smallest_first=CUSTOMER_PAYLOAD + ["CREATED_DATE"],
    )


def customer_current_details(spark: SparkSession, landing_root: str) -> DataFrame:
    """Current descriptive state of every customer: its latest delivered row."""
    latest = _latest_customers(landing(spark, landing_root).read("RAW_CUSTOMERS"))
    return latest.select(
        "CUSTOMER_ID", "HASHDIFF", *CUSTOMER_PAYLOAD, "CREATED_DATE", LANDED_AT
    )


def customer_state_as_of(
    spark: SparkSession, landing_root: str, as_of: str = CUSTOMER_AS_OF
) -> DataFrame:
    """Each customer's state as known at ``as_of`` (rows landed at or before it)."""
    customers = landed_until(landing(spark, landing_root).read("RAW_CUSTOMERS"), as_of)
    latest = _latest_customers(customers)
    return latest.select("CUSTOMER_ID", "HASHDIFF", "CITY", "COUNTRY", LANDED_AT)


def latest_orders(orders: DataFrame, *more: Column) -> DataFrame:
    """The latest state of every order and further aggregates of its rows, in one aggregation.

    On equal landing times the greatest hashdiff counts. States with one hashdiff differ only
    in an order state that is NULL or empty; the empty one counts.
    """
    hashed = orders.where(F.col("ORDER_ID").isNotNull()).withColumn("HASHDIFF", hash_columns(ORDER_PAYLOAD))
    latest = F.max(F.struct(LANDED_AT, "HASHDIFF", *ORDER_PAYLOAD)).alias("latest")
    return hashed.groupBy("ORDER_ID").agg(latest, *more).withColumns(
        {name: F.col("latest")[name] for name in (*ORDER_PAYLOAD, LANDED_AT)}
    ).drop("latest")


def order_current_state(spark: SparkSession, landing_root: str) -> DataFrame:
    """Current state of every order from its latest delivery, with its number of states."""
    states = F.count_distinct("HASHDIFF").cast("bigint").alias("STATES")
    orders = latest_orders(landing(spark, landing_root).read("RAW_ORDERS"), states)
    return orders.select("ORDER_ID", *ORDER_PAYLOAD, LANDED_AT, "STATES")


def hub_keys_first_seen(spark: SparkSession, landing_root: str) -> DataFrame:
    """For every hub key, the earliest landing time among its own source's rows."""
    sources = raw_sources(spark, landing_root)
    parts = []
    for spec in HUBS:
        seen = history.first_seen(source_for(spec, sources), spec.keys, LANDED_AT, "FIRST_LANDED_AT")
        parts.append(
            seen.select(
                F.lit(spec.name).alias("TABLE_NAME"),
                hash_columns(list(spec.keys)).alias("ROW_KEY"),
                "FIRST_LANDED_AT",
            )
        )
    return _stack(parts)


# A hub key is overdue when its source has not delivered it for this long before the
# last landing time of that source.
OVERDUE_AFTER_DAYS = 30


def hub_keys_last_seen(spark: SparkSession, landing_root: str) -> DataFrame:
    """For every hub key: first and last landing time, rows delivered, and whether overdue.

    A key is overdue when its last delivery is more than ``OVERDUE_AFTER_DAYS`` before
    the latest landing time of its source: a candidate for a soft delete.
    """
    sources = raw_sources(spark, landing_root)
    parts = []
    for spec in HUBS:
        src = source_for(spec, sources)
        # The source's latest landing time: one value, read as a literal.
        latest = src.agg(F.max(LANDED_AT).cast("string")).first()[0]
        span = history.seen_span(src, spec.keys, LANDED_AT).withColumn(
            "__latest", F.lit(latest).cast("timestamp_ntz")
        )
        parts.append(
            span.select(
                F.lit(spec.name).alias("TABLE_NAME"),
                hash_columns(list(spec.keys)).alias("ROW_KEY"),
                F.col("FIRST_SEEN").alias("FIRST_LANDED_AT"),
                F.col("LAST_SEEN").alias("LAST_LANDED_AT"),
                "ROWS",
                (F.col("LAST_SEEN") < F.col("__latest") - F.expr(f"INTERVAL {OVERDUE_AFTER_DAYS} DAYS")).alias(
                    "OVERDUE"
                ),
            )
        )
    return _stack(parts)


def order_customer_effectivity(spark: SparkSession, landing_root: str) -> DataFrame:
    """When each order-customer link was in force, from the deliveries in landing order.

    Per order, a new period starts whenever a delivery names a different customer
    than the one before (guest deliveries without a customer are skipped); each
    period runs until the next starts. Orders re-assigned to another customer show
    several periods.
    """
    orders = landing(spark, landing_root).read("RAW_ORDERS").where(
        F.col("ORDER_ID").isNotNull() & F.col("CUSTOMER_ID").isNotNull()
    )
    pairs = orders.select(
        "ORDER_ID",
        "CUSTOMER_ID",
        hash_columns(["ORDER_ID", "CUSTOMER_ID"]).alias("HK_L_LINK_ORDER_CUSTOMER"),
        LANDED_AT,
    )
    changes = history.change_log(pairs, ["ORDER_ID"], "HK_L_LINK_ORDER_CUSTOMER", LANDED_AT, ["CUSTOMER_ID"])
    periods = history.timeline(
        changes, ["ORDER_ID"], LANDED_AT, "HK_L_LINK_ORDER_CUSTOMER",
        valid_from="EFFECTIVE_FROM", valid_to="EFFECTIVE_TO",
    )
    return periods.select(
        "HK_L_LINK_ORDER_CUSTOMER", "ORDER_ID", "CUSTOMER_ID", "EFFECTIVE_FROM", "EFFECTIVE_TO", "IS_CURRENT"
    )


def vault_growth_by_day(spark: SparkSession, landing_root: str) -> DataFrame:
    """New keys and states per table per landing day (by each key's first yielding row)."""
    sources = raw_sources(spark, landing_root)
    parts = []
    for spec in models.RAW_VAULT:
        rows = source_for(spec, sources).withColumn("LANDED_DAY", F.to_date(F.col(LANDED_AT)))
        built = build_entity(spec, rows, load_ts=VAULT_LOAD_TS, earliest="LANDED_DAY")
        parts.append(
            built.groupBy("LANDED_DAY")
            .agg(F.count(F.lit(1)).cast("bigint").alias("NEW_ROWS"))
            .select(F.lit(spec.name).alias("TABLE_NAME"), "LANDED_DAY", "NEW_ROWS")
        )
    return _stack(parts)


def approx_key_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Estimated distinct non-NULL values per source key column (HLL sketches)."""
    sources = raw_sources(spark, landing_root)
    return checks.approx_distinct_keys(
        {name: (sources[name], cols) for name, cols in KEY_COLUMNS.items()}
    )



def key_turnover(spark: SparkSession, landing_root: str) -> DataFrame:
    """Estimated keys that each source column gained and lost from month to month, from daily
    summaries stored in the vault folder."""
    store = VaultStore(spark, run_folder(spark, "turnover"))
    store.write(turnover.daily_key_sketches(raw_sources(spark, landing_root), KEY_COLUMNS), "KEY_SKETCHES")
    return turnover.monthly_turnover(store.read("KEY_SKETCHES"))


KEYED_TABLES = ["CUSTOMER", "SUPPLIER", "PART", "ORDERS", "LINEITEM"]


def business_key_candidates(spark: SparkSession, landing_root: str) -> DataFrame:
    """Exact and near business keys of sources that no model describes yet."""
    zone, found = landing(spark, landing_root), []
    for name in KEYED_TABLES:
        total, sets = discovery.identifying_columns(zone.read(name))
        found += [(name.lower(), ",".join(columns), "near" if misses else "exact", total, misses) for columns, misses in sets]
    return spark.createDataFrame(found, "TABLE_NAME string, KEY_COLUMNS string, KEY_TYPE string, ROW_COUNT long, MISSES long")

"""The standard raw vault over the three landing sources, as ready-made specs.

Nine tables: five hubs, two links and two satellites, each tagged for selective
refresh. Three further definitions follow the older hand-written setup scripts:
a customer hub and satellite with script-style audit columns and a three-part
record source, and a standalone satellite whose survivor is the earliest
``CREATED_DATE``.
"""

from __future__ import annotations

from hashvault.plans.spec import EntitySpec

CUSTOMERS = "LAKE.LANDING.RAW_CUSTOMERS"
ORDERS = "LAKE.LANDING.RAW_ORDERS"
PRODUCTS = "LAKE.LANDING.RAW_PRODUCTS"

HUB_TAGS = ("hub", "raw_vault")
LINK_TAGS = ("link", "raw_vault")
SAT_TAGS = ("satellite", "raw_vault")

HUB_CUSTOMER = EntitySpec("HUB_CUSTOMER", "hub", CUSTOMERS, ("CUSTOMER_ID",), tags=HUB_TAGS)
HUB_ORDER = EntitySpec("HUB_ORDER", "hub", ORDERS, ("ORDER_ID",), tags=HUB_TAGS)
HUB_PRODUCT = EntitySpec("HUB_PRODUCT", "hub", PRODUCTS, ("PRODUCT_ID",), tags=HUB_TAGS)
HUB_STORE = EntitySpec("HUB_STORE", "hub", ORDERS, ("STORE_KEY",), tags=HUB_TAGS)
HUB_SUPPLIER = EntitySpec("HUB_SUPPLIER", "hub", PRODUCTS, ("SUPPLIER_ID",), tags=HUB_TAGS)
LINK_ORDER_CUSTOMER = EntitySpec(
    "LINK_ORDER_CUSTOMER", "link", ORDERS, ("ORDER_ID", "CUSTOMER_ID"), tags=LINK_TAGS
)
LINK_ORDER_PRODUCT = EntitySpec(
    "LINK_ORDER_PRODUCT", "link", ORDERS, ("ORDER_ID", "PRODUCT_ID"), tags=LINK_TAGS
)
SAT_CUSTOMER_DETAILS = EntitySpec(
    "SAT_CUSTOMER_DETAILS",
    "satellite",
    CUSTOMERS,
    ("CUSTOMER_ID",),
    payload=("FIRST_NAME", "LAST_NAME", "CUSTOMER_EMAIL", "CITY", "COUNTRY"),
    parent="HUB_CUSTOMER",
    tags=SAT_TAGS,
)
SAT_ORDER_DETAILS = EntitySpec(
    "SAT_ORDER_DETAILS",
    "satellite",
    ORDERS,
    ("ORDER_ID",),
    payload=("ORDER_DATE", "TOTAL_PRICE", "ORDER_STATE"),
    parent="HUB_ORDER",
    tags=SAT_TAGS,
)

RAW_VAULT = (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    HUB_STORE,
    HUB_SUPPLIER,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER_DETAILS,
    SAT_ORDER_DETAILS,
)

BY_NAME = {s.name: s for s in RAW_VAULT}

# Script-style customer tables.
HUB_CUSTOMERS = EntitySpec(
    "HUB_CUSTOMERS",
    "hub",
    CUSTOMERS,
    ("CUSTOMER_ID",),
    hash_name="HK_H_CUSTOMERS",
    style="script",
    tags=("hub", "script"),
)
SAT_CUSTOMERS_DETAILS = EntitySpec(
    "SAT_CUSTOMERS_DETAILS",
    "satellite",
    CUSTOMERS,
    ("CUSTOMER_ID",),
    payload=("FIRST_NAME", "LAST_NAME", "EMAIL", "CITY", "COUNTRY", "CREATED_DATE"),
    parent="HUB_CUSTOMERS",
    hash_name="HK_H_CUSTOMERS",
    style="script",
    tags=("satellite", "script"),
    source_renames=(("CUSTOMER_EMAIL", "EMAIL"),),
)
SAT_CUSTOMERS_DETAILS_ORDERED = EntitySpec(
    "SAT_CUSTOMERS_DETAILS",
    "satellite",
    CUSTOMERS,
    ("CUSTOMER_ID",),
    payload=("FIRST_NAME", "LAST_NAME", "CUSTOMER_EMAIL", "CITY", "COUNTRY", "CREATED_DATE"),
    parent="HUB_CUSTOMERS",
    hash_name="HK_H_CUSTOMERS",
    style="script",
    order_by=("CREATED_DATE",),
    tags=("satellite", "script"),
)

"""Small hand-made rows with the dirt a landing zone delivers.

All names, mails and values here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

D = dt.date
TS = dt.datetime

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("CUSTOMER_ID", T.StringType()),
        T.StructField("FIRST_NAME", T.StringType()),
        T.StructField("LAST_NAME", T.StringType()),
        T.StructField("CUSTOMER_EMAIL", T.StringType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("CREATED_DATE", T.DateType()),
        T.StructField("LANDED_AT", T.TimestampNTZType()),
    ]
)

# (key, first, last, mail, city, country, created, landed)
CUSTOMERS = [
    ("1", "Ann", "Lee", "ann@example.com", "Oslo", "NO", D(2024, 1, 1), TS(2024, 1, 1, 8)),
    ("1", "Ann", "Lee", "ann@example.com", "Oslo", "NO", D(2024, 1, 1), TS(2024, 1, 1, 8)),
    ("1", "Ann", "Lee", "ann@example.com", "Bergen", "NO", D(2024, 2, 1), TS(2024, 2, 1, 8)),
    ("1", "Ann", "Lee", "ann@example.com", "Oslo", "NO", D(2024, 3, 1), TS(2024, 3, 1, 8)),
    (None, "No", "Key", None, None, None, None, TS(2024, 1, 2, 8)),
    ("2", "Bo", None, None, None, None, D(2024, 1, 2), TS(2024, 1, 2, 9)),
    ("2", "Bo", "", None, None, None, D(2024, 1, 2), TS(2024, 1, 2, 9)),
    ("3", "a|b", "c", None, None, None, D(2024, 1, 3), TS(2024, 1, 3, 8)),
    ("3", "a", "b|c", None, None, None, D(2024, 1, 3), TS(2024, 1, 3, 8)),
    ("4", None, None, None, None, None, None, TS(2024, 1, 4, 8)),
    ("", "Empty", "Key", None, None, None, None, TS(2024, 1, 5, 8)),
    (" 1", "Ann", "Lee", "ann@example.com", "Oslo", "NO", D(2024, 1, 1), TS(2024, 1, 6, 8)),
    ("x", "Žofie", None, None, None, None, None, TS(2024, 1, 7, 8)),
    ("X", "Žofie", None, None, None, None, None, TS(2024, 1, 7, 9)),
]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("ORDER_ID", T.LongType()),
        T.StructField("CUSTOMER_ID", T.StringType()),
        T.StructField("PRODUCT_ID", T.LongType()),
        T.StructField("STORE_KEY", T.StringType()),
        T.StructField("ORDER_DATE", T.DateType()),
        T.StructField("TOTAL_PRICE", T.DecimalType(12, 2)),
        T.StructField("ORDER_STATE", T.StringType()),
        T.StructField("LANDED_AT", T.TimestampNTZType()),
    ]
)

ORDERS = [
    (100, "1", 10, "S1", D(2024, 1, 2), Decimal("10.50"), "OPEN", TS(2024, 1, 2, 8)),
    (100, "1", 11, "S1", D(2024, 1, 2), Decimal("10.50"), "OPEN", TS(2024, 1, 2, 8)),
    (100, "1", 11, "S1", D(2024, 1, 2), Decimal("10.50"), "SHIPPED", TS(2024, 1, 3, 8)),
    (101, None, 10, None, D(2024, 1, 3), Decimal("5.00"), "OPEN", TS(2024, 1, 3, 9)),
    (102, "99", None, "S2", D(2024, 1, 4), None, "OPEN", TS(2024, 1, 4, 8)),
    (None, "2", 10, "S3", D(2024, 1, 5), Decimal("1.00"), "OPEN", TS(2024, 1, 5, 8)),
]

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("PRODUCT_ID", T.LongType()),
        T.StructField("SUPPLIER_ID", T.LongType()),
        T.StructField("LANDED_AT", T.TimestampNTZType()),
    ]
)

PRODUCTS = [
    (10, 7, TS(2024, 1, 1, 8)),
    (10, 8, TS(2024, 1, 1, 9)),
    (11, 7, TS(2024, 1, 2, 8)),
    (12, None, TS(2024, 1, 2, 9)),
    (None, 9, TS(2024, 1, 3, 8)),
]


def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA)


def products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)


def sources(spark):
    return {"RAW_CUSTOMERS": customers(spark), "RAW_ORDERS": orders(spark), "RAW_PRODUCTS": products(spark)}

import datetime as dt

from pyspark.sql import functions as F

from hashvault.functions.hashing import hash_columns
from hashvault.operators import checks

from fixtures import customers, orders, products


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_not_null_tests_fail_on_raw_and_pass_on_empty(spark):
    tests = [("RAW_ORDERS", "PRODUCT_ID"), ("RAW_ORDERS", "ORDER_ID"), ("RAW_PRODUCTS", "SUPPLIER_ID")]
    out = as_dict(checks.not_null_tests({"RAW_ORDERS": orders(spark), "RAW_PRODUCTS": products(spark)}, tests), "TEST_NAME")
    assert out["not_null_RAW_ORDERS_PRODUCT_ID"]["FAILURES"] == 1
    assert out["not_null_RAW_ORDERS_PRODUCT_ID"]["STATUS"] == "FAIL"
    assert out["not_null_RAW_PRODUCTS_SUPPLIER_ID"]["FAILURES"] == 1
    empty = checks.not_null_tests({"RAW_ORDERS": orders(spark).limit(0)}, tests[:1]).first()
    assert (empty["FAILURES"], empty["STATUS"]) == (0, "PASS")


def test_failing_rows_keep_duplicates(spark):
    doubled = orders(spark).union(orders(spark))
    assert checks.failing_rows(doubled, "PRODUCT_ID").count() == 2


def test_row_counts_keep_empty_tables(spark):
    out = as_dict(checks.row_counts({"A": orders(spark), "B": orders(spark).limit(0)}), "TABLE_NAME")
    assert out["A"]["ROWS"] == 6 and out["B"]["ROWS"] == 0


def test_unique_key_report_finds_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",), ("c",)], "k string")
    out = checks.unique_key_report({"T": (df, ["k"]), "E": (df.limit(0), ["k"])})
    got = as_dict(out, "TABLE_NAME")
    assert (got["T"]["ROWS"], got["T"]["DISTINCT_KEYS"], got["T"]["DUPLICATE_KEYS"], got["T"]["STATUS"]) == (6, 3, 2, "FAIL")
    assert (got["E"]["ROWS"], got["E"]["STATUS"]) == (0, "PASS")


def test_orphans_are_counted_once_per_value(spark):
    link = spark.createDataFrame([("h1",), ("h1",), ("h2",), ("h3",)], "c string")
    hub = spark.createDataFrame([("h1",)], "k string")
    out = checks.orphan_report([("L", link, "c", "H", hub, "k")]).first()
    assert out["ORPHANS"] == 2


def test_freshness_flags_stale_and_empty_tables(spark):
    def table(ts):
        return spark.createDataFrame([(ts,)], "LOAD_TS string").select(F.col("LOAD_TS").cast("timestamp_ntz"))

    tables = {
        "FRESH": table("2024-04-01 00:00:00"),
        "OLD": table("2024-03-20 00:00:00"),
        "EMPTY": table("2024-04-01 00:00:00").limit(0),
    }
    out = as_dict(checks.freshness(tables, {"FRESH": 24, "OLD": 24, "EMPTY": 24}, "2024-04-01 18:00:00"), "TABLE_NAME")
    assert out["FRESH"]["STALE"] is False
    assert out["OLD"]["STALE"] is True
    assert out["EMPTY"]["STALE"] is True and out["EMPTY"]["LAST_LOAD_TS"] is None
    assert out["OLD"]["LAST_LOAD_TS"] == dt.datetime(2024, 3, 20)


def test_hash_collisions_see_null_versus_empty_and_pipes(spark):
    df = customers(spark).where(F.col("CUSTOMER_ID").isNotNull())
    payload = ["FIRST_NAME", "LAST_NAME"]
    out = checks.hash_collisions(
        df, "SAT", payload,
        group_hash=hash_columns(["CUSTOMER_ID"]), hashdiff=hash_columns(payload),
    )
    assert sorted(r["VARIANTS"] for r in out.collect()) == [2, 2]
    # Deduplicating the input columns first finds the same collisions.
    first = checks.hash_collisions(
        df, "SAT", payload,
        group_hash=hash_columns(["CUSTOMER_ID"]), hashdiff=hash_columns(payload),
        inputs=["CUSTOMER_ID", *payload],
    )
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in out.collect())


def test_key_variants(spark):
    df = spark.createDataFrame(
        [("WEB",), ("WEB",), (" WEB",), ("web",), ("ST-1",), ("ST-2 ",), ("st-2",), (" ST-3",), (None,)],
        "STORE_KEY string",
    )
    got = {r["STORE_KEY"]: (r["NORMALIZED_KEY"], r["ROWS"]) for r in checks.key_variants(df, "STORE_KEY").collect()}
    assert got == {
        "WEB": ("web", 2), " WEB": ("web", 1), "web": ("web", 1), "ST-2 ": ("st-2", 1), "st-2": ("st-2", 1),
    }


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).alias("k"), F.lit(None).cast("string").alias("n"))
    out = checks.approx_distinct_keys({"S": (df, ["k", "n"])})
    got = {r["COLUMN_NAME"]: r["APPROX_KEYS"] for r in out.collect()}
    assert abs(got["k"] - 7919) / 7919 < 0.05
    assert got["n"] == 0


def test_approx_distinct_keeps_case_and_blanks_apart(spark):
    rows = [("WEB",), ("web",), (" WEB",), ("WEB ",), ("WEB",), (None,)]
    df = spark.createDataFrame(rows, "k string").withColumn("d", F.lit("1.50").cast("decimal(12,2)"))
    got = {r["COLUMN_NAME"]: r["APPROX_KEYS"] for r in checks.approx_distinct_keys({"S": (df, ["k", "d"])}).collect()}
    assert got == {"k": 4.0, "d": 1.0}


def test_sketch_size_follows_the_error_bound():
    assert checks.sketch_size(0.01) == 14
    assert checks.sketch_size(0.5) == 4
    assert checks.sketch_size(0.0001) == 21


def test_source_report(spark):
    r = checks.source_report({"RAW_PRODUCTS": products(spark)}).first()
    assert (r["ROW_COUNT"], r["COLUMN_NAMES"], r["HAS_ROWS"]) == (5, ["PRODUCT_ID", "SUPPLIER_ID", "LANDED_AT"], True)

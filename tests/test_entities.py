import hashlib

import pytest
from pyspark.sql import functions as F

from hashvault.functions.audit import stamp
from hashvault.operators.entities import hub, link, satellite
from hashvault.plans import models
from hashvault.plans.build import build_entity
from hashvault.plans.spec import EntitySpec

from fixtures import customers, orders, products

LOAD = "2024-06-01 00:00:00"


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hub_keeps_every_non_null_text_key(spark):
    out = hub(customers(spark), ["CUSTOMER_ID"], hash_name="HK", record_source="RAW_CUSTOMERS", load_ts=LOAD)
    assert out.columns == ["HK", "CUSTOMER_ID", "LOAD_TS", "RECORD_SOURCE"]
    keys = {r["CUSTOMER_ID"]: r["HK"] for r in out.collect()}
    # Empty, blank-prefixed and case variants are separate keys; NULL is dropped.
    assert set(keys) == {"1", "2", "3", "4", "", " 1", "x", "X"}
    assert keys["1"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert keys[""] == "d41d8cd98f00b204e9800998ecf8427e"
    r = out.first()
    assert str(r["LOAD_TS"]) == "2024-06-01 00:00:00" and r["RECORD_SOURCE"] == "RAW_CUSTOMERS"
    assert dict(out.dtypes)["LOAD_TS"] == "timestamp_ntz"


def test_hub_with_colliding_multi_text_keys_keeps_one_row(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("a", None), ("a", "")], "k1 string, k2 string")
    out = hub(df, ["k1", "k2"], hash_name="HK", record_source="S", load_ts=LOAD)
    got = {r["HK"]: (r["k1"], r["k2"]) for r in out.collect()}
    assert got == {md5("a|b|c"): ("a", "b|c"), md5("a|"): ("a", "")}


def test_link_hashes_keys_not_hub_hashes(spark):
    out = build_entity(models.LINK_ORDER_PRODUCT, orders(spark), load_ts=LOAD)
    assert out.columns == [
        "HK_L_LINK_ORDER_PRODUCT", "HK_H_ORDER", "HK_H_PRODUCT", "ORDER_ID", "PRODUCT_ID",
        "LOAD_TS", "RECORD_SOURCE",
    ]
    got = {(r["ORDER_ID"], r["PRODUCT_ID"]): r for r in out.collect()}
    assert set(got) == {(100, 10), (100, 11), (101, 10)}
    assert got[(100, 10)]["HK_L_LINK_ORDER_PRODUCT"] == md5("100|10")
    assert got[(100, 10)]["HK_H_ORDER"] == md5("100")


def test_link_keeps_orphans_and_skips_null_pairs(spark):
    spec = EntitySpec("LINK_ORDER_CUSTOMER", "link", "RAW_ORDERS", ("ORDER_ID", "CUSTOMER_ID"))
    out = build_entity(spec, orders(spark), load_ts=LOAD)
    assert {(r["ORDER_ID"], r["CUSTOMER_ID"]) for r in out.collect()} == {(100, "1"), (102, "99")}
    assert out.first()["HK_L_LINK_ORDER_CUSTOMER"] in {md5("100|1"), md5("102|99")}


def test_store_hub_counts_rows_without_order_id(spark):
    out = build_entity(models.HUB_STORE, orders(spark), load_ts=LOAD)
    assert {r["STORE_KEY"] for r in out.collect()} == {"S1", "S2", "S3"}


def test_supplier_hub(spark):
    out = build_entity(models.HUB_SUPPLIER, products(spark), load_ts=LOAD)
    assert {r["SUPPLIER_ID"] for r in out.collect()} == {7, 8, 9}


def test_satellite_states_and_survivors(spark):
    out = build_entity(models.SAT_CUSTOMER_DETAILS, customers(spark), load_ts=LOAD)
    assert out.columns == [
        "HK_H_HUB_CUSTOMER", "HASHDIFF", "FIRST_NAME", "LAST_NAME", "CUSTOMER_EMAIL", "CITY",
        "COUNTRY", "LOAD_TS", "RECORD_SOURCE",
    ]
    by_key = {}
    for r in out.collect():
        by_key.setdefault(r["HK_H_HUB_CUSTOMER"], []).append(r)
    # A, B, A: two states.
    assert len(by_key[md5("1")]) == 2
    # NULL versus '': one state, the non-NULL survives (NULLs last).
    (bo,) = by_key[md5("2")]
    assert bo["LAST_NAME"] == ""
    # Pipe-shifted names: one state, the smaller payload survives.
    (three,) = by_key[md5("3")]
    assert (three["FIRST_NAME"], three["LAST_NAME"]) == ("a", "b|c")
    # An all-NULL payload is a state.
    (four,) = by_key[md5("4")]
    assert four["HASHDIFF"] == md5("||||")
    assert len(out.collect()) == 9


def test_script_satellite_counts_created_date(spark):
    out = build_entity(models.SAT_CUSTOMERS_DETAILS, customers(spark), load_ts=LOAD)
    assert "EMAIL" in out.columns and "CUSTOMER_EMAIL" not in out.columns
    assert out.columns[-3:] == ["EFFECTIVE_TS", "DWH_VALID_TS", "DSS_RECORD_SOURCE"]
    ones = [r for r in out.collect() if r["HK_H_CUSTOMERS"] == md5("1")]
    # A, B, A with a new creation date each time: three states.
    assert len(ones) == 3
    assert out.first()["DSS_RECORD_SOURCE"] == "LAKE.LANDING.RAW_CUSTOMERS"


def test_ordered_satellite_picks_earliest_order_column(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, "a", None, dt.date(2024, 1, 5)), (1, "a", "", dt.date(2024, 1, 1)), (1, "a", "", None)],
        "k bigint, p1 string, p2 string, when date",
    )
    out = satellite(df, ["k"], ["p1", "p2"], hash_name="HK", record_source="S", load_ts=LOAD,
                    order_by=["when"], carry=["when"])
    # All three collide on 'a|'; the earliest date wins, NULL dates last.
    (r,) = out.collect()
    assert (r["p1"], r["p2"], str(r["when"])) == ("a", "", "2024-01-01")


def test_result_does_not_depend_on_input_order_or_copies(spark):
    base = customers(spark)
    shuffled = base.union(base).repartition(7).orderBy(F.rand(3))
    for spec in (models.SAT_CUSTOMER_DETAILS, models.HUB_CUSTOMER):
        a = rows(build_entity(spec, base, load_ts=LOAD))
        b = rows(build_entity(spec, shuffled, load_ts=LOAD))
        assert a == b


def test_empty_source_gives_empty_tables(spark):
    empty = customers(spark).limit(0)
    for spec in (models.HUB_CUSTOMER, models.SAT_CUSTOMER_DETAILS):
        assert build_entity(spec, empty, load_ts=LOAD).count() == 0


def test_generated_names_are_rejected(spark):
    df = spark.createDataFrame([(1, "x")], "LOAD_TS bigint, b string")
    with pytest.raises(ValueError):
        hub(df, ["LOAD_TS"], hash_name="HK", record_source="S")
    with pytest.raises(ValueError):
        stamp(df, "S")


def test_link_needs_two_keys(spark):
    with pytest.raises(ValueError):
        link(orders(spark), ["ORDER_ID"], hash_name="HK", record_source="S")


def test_stamp_styles(spark):
    out = stamp(products(spark), "RAW_PRODUCTS", LOAD)
    assert out.columns == ["PRODUCT_ID", "SUPPLIER_ID", "LANDED_AT", "LOAD_TS", "RECORD_SOURCE"]
    assert out.count() == 5
    out = stamp(products(spark), "LAKE.LANDING.RAW_PRODUCTS", LOAD, style="script")
    assert out.columns[-3:] == ["EFFECTIVE_TS", "DWH_VALID_TS", "DSS_RECORD_SOURCE"]


def test_states_that_share_a_text_leave_the_smallest_one(spark):
    rows = [(1, "a|b", "c"), (1, "a", "b|c"), (1, None, "x"), (1, "", "x"), (1, "p", "q"), (1, "p", "q"), (2, None, None)]
    table = satellite(spark.createDataFrame(rows, "K int, A string, B string"), ["K"], ["A", "B"], hash_name="HK_K", record_source="R", load_ts="2024-01-01")
    assert sorted((r["A"], r["B"]) for r in table.where("A IS NOT NULL").collect()) == [("", "x"), ("a", "b|c"), ("p", "q")]
    assert table.count() == 4

import pytest

from hashvault.sources.landing import RAW_SCHEMAS, LandingZone, SchemaMismatch, table_of


def test_logical_names_resolve_to_tables():
    assert table_of("LAKE.LANDING.RAW_ORDERS") == "RAW_ORDERS"
    assert table_of("landing.raw_orders") == "RAW_ORDERS"


def test_declared_schema_read(spark, small_dir):
    df = LandingZone(spark, small_dir).source("LANDING", "RAW_ORDERS")
    assert df.schema.simpleString() == (
        "struct<ORDER_ID:bigint,CUSTOMER_ID:bigint,PRODUCT_ID:bigint,STORE_KEY:string,ORDER_DATE:date,"
        "TOTAL_PRICE:decimal(12,2),ORDER_STATE:string,LANDED_AT:timestamp_ntz>"
    )


def test_mismatching_file_is_rejected(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "ORDER_ID string, STORE_KEY string")
    bad.write.parquet(str(tmp_path / "raw_orders.parquet"))
    with pytest.raises(SchemaMismatch):
        LandingZone(spark, str(tmp_path)).read("RAW_ORDERS")


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        LandingZone(spark, str(tmp_path)).read("RAW_ORDERS")


def test_sources_as_sql_views(spark, small_dir):
    names = LandingZone(spark, small_dir).register_views()
    assert names == ["RAW_CUSTOMERS", "RAW_ORDERS", "RAW_PRODUCTS"]
    n = spark.sql("SELECT count(*) AS n FROM RAW_ORDERS WHERE ORDER_ID IS NULL").first()["n"]
    assert n == LandingZone(spark, small_dir).read("RAW_ORDERS").where("ORDER_ID IS NULL").count()


def test_stored_tables_as_sql_views(spark, small_dir, tmp_path):
    from hashvault.plans import models
    from hashvault.plans.build import build_entity
    from hashvault.plans.store import VaultStore

    store = VaultStore(spark, str(tmp_path))
    hub = build_entity(models.HUB_PRODUCT, LandingZone(spark, small_dir).read("RAW_PRODUCTS"))
    store.write(hub, "HUB_PRODUCT")
    store.write(hub, "HUB_PRODUCT")
    store.register_views(["HUB_PRODUCT"])
    assert spark.sql("SELECT count(*) AS n FROM HUB_PRODUCT").first()["n"] == hub.count()


def test_day_partitioned_landing_folder_prunes_and_gives_the_same_vault(spark, small_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from hashvault.plans import models
    from hashvault.plans.refresh import refresh_incremental, stored_row_keys_with_load
    from hashvault.plans.store import VaultStore
    from hashvault.sources.landing import LANDED_DATE, landed_on, landed_until

    flat = LandingZone(spark, small_dir)
    root = tmp_path / "landing"
    for name in ("RAW_CUSTOMERS", "RAW_ORDERS", "RAW_PRODUCTS"):
        flat.read(name).withColumn(LANDED_DATE, F.to_date("LANDED_AT")).write.partitionBy(
            LANDED_DATE
        ).parquet(str(root / name.lower()))
    parted = LandingZone(spark, str(root), suffix="")
    orders = parted.read("RAW_ORDERS")
    assert LANDED_DATE in orders.columns

    window = landed_on(orders, dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(LANDED_DATE" in plan
    assert window.count() == landed_on(flat.read("RAW_ORDERS"), dt.date(2024, 2, 1), dt.date(2024, 2, 29)).count()
    until = "2024-03-15 12:00:00"
    assert landed_until(orders, until).count() == landed_until(flat.read("RAW_ORDERS"), until).count()

    def vault(zone, folder):
        store = VaultStore(spark, str(tmp_path / folder))
        refresh_incremental(models.RAW_VAULT, zone.sources(), store, days_per_pass=31)
        return sorted(tuple(r) for r in stored_row_keys_with_load(models.RAW_VAULT, store).collect())

    assert vault(parted, "v-parted") == vault(flat, "v-flat")


def test_one_misfit_file_among_good_ones_is_an_error(spark, tmp_path):
    good = spark.createDataFrame([(1, 2, None)], RAW_SCHEMAS["RAW_PRODUCTS"])
    folder = str(tmp_path / "raw_products.parquet")
    good.write.parquet(folder)
    good.drop("PRODUCT_ID").write.mode("append").parquet(folder)
    zone = LandingZone(spark, str(tmp_path))
    for read in (zone.read, zone.read_stream):
        with pytest.raises(SchemaMismatch):
            read("RAW_PRODUCTS")

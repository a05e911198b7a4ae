"""The physical plans the builds rely on at scale."""

from pyspark.sql import functions as F

from hashvault.plans import models
from hashvault.plans.build import build_entity
from hashvault.plans.refresh import apply_batch, missing_rows
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import LandingZone


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def build(spark, small_dir, spec):
    source = LandingZone(spark, small_dir).read(spec.source_table)
    return build_entity(spec, source, load_ts="2024-06-01 00:00:00")


def test_hub_dedupes_before_hashing_with_one_shuffle(spark, small_dir):
    p = plan(build(spark, small_dir, models.HUB_ORDER))
    assert p.count("Exchange") == 1
    assert "HashAggregate" in p
    assert "PushedFilters: [IsNotNull(ORDER_ID)]" in p
    assert "ReadSchema: struct<ORDER_ID:bigint>" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p


def test_link_reads_only_its_keys(spark, small_dir):
    p = plan(build(spark, small_dir, models.LINK_ORDER_CUSTOMER))
    assert p.count("Exchange") == 1
    assert "ReadSchema: struct<ORDER_ID:bigint,CUSTOMER_ID:bigint>" in p


def test_satellite_limits_groups_before_the_shuffle(spark, small_dir):
    p = plan(build(spark, small_dir, models.SAT_ORDER_DETAILS))
    # Distinct tuples first (map-side combine), then top-1 per (hash, hashdiff).
    assert p.count("Exchange") == 2
    assert "HashAggregate" in p
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "PushedFilters: [IsNotNull(ORDER_ID)]" in p
    assert "LANDED_AT" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_satellite_hashes_only_after_the_shuffle_of_clear_states(spark, small_dir):
    p = plan(build(spark, small_dir, models.SAT_ORDER_DETAILS))
    clear = [line for line in p.splitlines() if "Exchange hashpartitioning(ORDER_ID" in line]
    assert len(clear) == 1
    # The other shuffle belongs to states whose text is NULL, empty or holds the separator.
    assert p.count("Exchange hashpartitioning(") == 2 and "Contains(" in p


def test_rows_are_placed_in_buckets_before_they_are_hashed(spark, small_dir, tmp_path):
    source = LandingZone(spark, small_dir).read("RAW_ORDERS")
    spec, store = models.LINK_ORDER_PRODUCT, VaultStore(spark, str(tmp_path / "placed"), buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        apply_batch([spec], {"RAW_ORDERS": source.limit(500)}, store, load_ts="2024-06-01 00:00:00")
        built = build_entity(spec, source, load_ts="2024-06-01 00:00:00", buckets=4)
        p = plan(missing_rows(spec, built, store))
        assert "SortMergeJoin" in p
        # One shuffle for distinct keys, one into buckets; none of the hashed rows.
        assert p.count("Exchange") == 2 and "Exchange hashpartitioning(HK_L" not in p
        apply_batch([spec], {"RAW_ORDERS": source}, store, load_ts="2024-06-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    stored = store.read(spec.name)
    assert stored.count() == stored.select("HK_L_LINK_ORDER_PRODUCT").distinct().count() == built.count()
    per_file = stored.select(F.input_file_name().alias("f"), F.pmod(F.hash("HK_L_LINK_ORDER_PRODUCT"), F.lit(4)).alias("b")).distinct()
    assert per_file.groupBy("f").count().where("count > 1").count() == 0
    assert per_file.count() <= 8

import datetime as dt
import random

from pyspark.sql import functions as F

from hashvault.plans import models
from hashvault.plans.refresh import (
    apply_batch,
    apply_days,
    completed_days,
    refresh_full,
    refresh_incremental,
    refresh_selected,
    select_specs,
    stored_row_keys,
    stored_row_keys_with_load,
)
from hashvault.plans.build import build_vault, vault_row_keys
from hashvault.plans.store import VaultStore

from fixtures import sources

LOAD = "2024-06-01 00:00:00"
SPECS = [s for s in models.RAW_VAULT if s.name != "LINK_ORDER_CUSTOMER"]


def keyset(df):
    return sorted(tuple(r) for r in df.collect())


def full_keys(spark, srcs, specs=SPECS):
    return keyset(vault_row_keys(specs, build_vault(specs, srcs, load_ts=LOAD)))


def test_full_refresh_forgets_rows_gone_from_the_source(spark, scratch):
    srcs = sources(spark)
    store = VaultStore(spark, scratch)
    refresh_full(SPECS, srcs, store, load_ts=LOAD)
    later = {t: df.where(F.col("LANDED_AT") >= "2024-01-03") for t, df in srcs.items()}
    refresh_full(SPECS, later, store, load_ts=LOAD)
    assert keyset(stored_row_keys(SPECS, store)) == full_keys(spark, later)


def test_selected_refresh_leaves_other_tables_untouched(spark, scratch):
    srcs = sources(spark)
    early = {t: df.where(F.col("LANDED_AT") < "2024-01-02") for t, df in srcs.items()}
    store = VaultStore(spark, scratch)
    refresh_full(SPECS, early, store, load_ts=LOAD)
    before = {s.name: keyset(store.read(s.name)) for s in SPECS}
    done = refresh_selected(SPECS, srcs, store, tags=["satellite"], load_ts=LOAD)
    assert set(done) == {"SAT_CUSTOMER_DETAILS", "SAT_ORDER_DETAILS"}
    for s in SPECS:
        now = keyset(store.read(s.name))
        if s.name in done:
            assert now == keyset(build_vault([s], srcs, load_ts=LOAD)[s.name])
        else:
            assert now == before[s.name]


def test_select_by_name_and_tag_exact():
    assert [s.name for s in select_specs(models.RAW_VAULT, names=["HUB_ORDER"])] == ["HUB_ORDER"]
    assert len(select_specs(models.RAW_VAULT, tags=["hub"])) == 5
    assert select_specs(models.RAW_VAULT, tags=["Hub"]) == []


def test_batches_in_any_split_give_the_full_build(spark, tmp_path):
    srcs = sources(spark)
    moments = sorted(
        {r["LANDED_AT"] for df in srcs.values() for r in df.select("LANDED_AT").collect()}
    )
    rng = random.Random(7)
    for trial in range(2):
        cuts = sorted(rng.sample(moments, 3))
        bounds = [None] + cuts + [None]
        store = VaultStore(spark, str(tmp_path / f"split{trial}"))
        for lo, hi in zip(bounds, bounds[1:]):
            batch = {}
            for t, df in srcs.items():
                cond = F.lit(True)
                if lo is not None:
                    cond = cond & (F.col("LANDED_AT") >= F.lit(lo))
                if hi is not None:
                    cond = cond & (F.col("LANDED_AT") < F.lit(hi))
                batch[t] = df.where(cond)
            apply_batch(SPECS, batch, store, load_ts=LOAD)
        assert keyset(stored_row_keys(SPECS, store)) == full_keys(spark, srcs)


def test_replayed_batch_appends_nothing(spark, scratch):
    srcs = sources(spark)
    store = VaultStore(spark, scratch)
    first = apply_batch(SPECS, srcs, store, load_ts=LOAD, report=True)
    assert first.count() == len(full_keys(spark, srcs))
    again = apply_batch(SPECS, srcs, store, load_ts=LOAD, report=True)
    assert again.count() == 0


def _expected_with_load(spark, srcs):
    """Brute force: apply each landing day on its own, oldest first."""
    days = sorted({r["LANDED_AT"].date() for df in srcs.values() for r in df.select("LANDED_AT").collect()})
    seen = {}
    for day in days:
        batch = {t: df.where(F.to_date("LANDED_AT") == F.lit(day)) for t, df in srcs.items()}
        stamp = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for row in vault_row_keys(SPECS, build_vault(SPECS, batch, load_ts=LOAD)).collect():
            seen.setdefault(tuple(row), stamp)
    return sorted(k + (v,) for k, v in seen.items())


def test_daily_refresh_stamps_each_key_with_its_first_day(spark, tmp_path):
    srcs = sources(spark)
    expected = _expected_with_load(spark, srcs)
    for per_pass in (1, 3):
        store = VaultStore(spark, str(tmp_path / f"p{per_pass}"))
        refresh_incremental(SPECS, srcs, store, days_per_pass=per_pass)
        got = sorted(tuple(r) for r in stored_row_keys_with_load(SPECS, store).collect())
        assert got == expected


def test_daily_refresh_resumes_after_a_stop_inside_a_batch(spark, scratch):
    srcs = sources(spark)
    store = VaultStore(spark, scratch)
    refresh_incremental(SPECS, srcs, store, until=dt.date(2024, 1, 2))
    assert max(completed_days(store)) == dt.date(2024, 1, 2)
    apply_days(SPECS[:3], srcs, store, dt.date(2024, 1, 3), dt.date(2024, 1, 3))
    applied = refresh_incremental(SPECS, srcs, store)
    assert applied[0] == dt.date(2024, 1, 3)
    got = sorted(tuple(r) for r in stored_row_keys_with_load(SPECS, store).collect())
    assert got == _expected_with_load(spark, srcs)
    assert refresh_incremental(SPECS, srcs, store) == []


def test_bucketed_store_gives_the_same_vault_and_survives_a_new_catalog(spark, tmp_path):
    srcs = sources(spark)
    store = VaultStore(spark, str(tmp_path / "bucketed"), buckets=4)
    refresh_incremental(SPECS, srcs, store, until=dt.date(2024, 1, 2))
    # A new session knows nothing of the tables: drop the catalog entries (the files
    # stay, the tables are external) and carry on with a new store object.
    for s in SPECS:
        spark.sql(f"DROP TABLE IF EXISTS {store.table_name(s.name)}")
    again = VaultStore(spark, str(tmp_path / "bucketed"), buckets=4)
    refresh_incremental(SPECS, srcs, again)
    got = sorted(tuple(r) for r in stored_row_keys_with_load(SPECS, again).collect())
    assert got == _expected_with_load(spark, srcs)


def test_bucketed_anti_join_shuffles_only_the_batch(spark, tmp_path):
    from hashvault.plans.build import build_entity
    from hashvault.plans.refresh import missing_rows

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        srcs = sources(spark)
        store = VaultStore(spark, str(tmp_path / "b"), buckets=4)
        spec = models.HUB_ORDER
        store.write(build_entity(spec, srcs["RAW_ORDERS"], load_ts=LOAD), spec.name, spec.unique_key)
        new = missing_rows(spec, build_entity(spec, srcs["RAW_ORDERS"], load_ts=LOAD), store)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan
        stored_side = plan.split("SortMergeJoin")[1]
        assert stored_side.count("Exchange hashpartitioning(HK_H_HUB_ORDER") == 1
        assert new.count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bucketed_write_adds_one_file_per_bucket(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    store = VaultStore(spark, str(tmp_path / "files"), buckets=4)
    rows = spark.range(0, 2000, numPartitions=8).select(F.md5(F.col("id").cast("string")).alias("HK"))
    store.write(rows, "T", ["HK"])
    store.append(spark.range(2000, 2100, numPartitions=8).select(F.md5(F.col("id").cast("string")).alias("HK")), "T", ["HK"])
    files = [f for f in os.listdir(store.path("T")) if f.endswith(".parquet")]
    assert len(files) <= 8
    back = store.read("T")
    assert back.count() == 2100
    # Each file holds only rows of its own bucket.
    per_file = back.select(F.input_file_name().alias("f"), F.pmod(F.hash("HK"), F.lit(4)).alias("b"))
    assert per_file.groupBy("f").agg(F.count_distinct("b").alias("n")).where("n > 1").count() == 0


def test_append_after_a_shuffled_anti_join_adds_one_file_per_bucket(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    def keys(lo, hi):
        return spark.range(lo, hi, numPartitions=8).select(F.md5(F.col("id").cast("string")).alias("HK"))

    store = VaultStore(spark, str(tmp_path / "aligned"), buckets=4)
    store.write(keys(0, 2000), "T", ["HK"])
    before = {f for f in os.listdir(store.path("T")) if f.endswith(".parquet")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = keys(1500, 3000).join(store.read_keys("T", ["HK"]), ["HK"], "left_anti")
        store.append(new, "T", ["HK"], by_bucket=True)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    added = {f for f in os.listdir(store.path("T")) if f.endswith(".parquet")} - before
    assert 0 < len(added) <= 4
    assert store.read("T").count() == 3000
    assert store.read("T").select("HK").distinct().count() == 3000


def _order_rows(spark, ids, landed):
    from hashvault.sources.landing import RAW_SCHEMAS

    schema = RAW_SCHEMAS["RAW_ORDERS"]
    rows = [tuple({"ORDER_ID": i, "LANDED_AT": landed}.get(f.name) for f in schema.fields) for i in ids]
    return spark.createDataFrame(rows, schema)


def test_another_bucket_setting_never_duplicates_stored_keys(spark, tmp_path):
    rows = {"RAW_ORDERS": _order_rows(spark, range(200), dt.datetime(2024, 5, 1, 9))}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for first, *later in ((4, 8, None), (None, 4)):
            root = str(tmp_path / f"vault-{first}")
            apply_batch([models.BY_NAME["HUB_ORDER"]], rows, VaultStore(spark, root, buckets=first))
            for buckets in later:
                again = VaultStore(spark, root, buckets=buckets)
                spark.sql(f"DROP DATABASE IF EXISTS {again.database} CASCADE")
                apply_batch([models.BY_NAME["HUB_ORDER"]], rows, again)
                assert again.read("HUB_ORDER").count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_landing_later_on_a_recorded_day_are_loaded(spark, tmp_path):
    noon = _order_rows(spark, [1, 2], dt.datetime(2024, 5, 1, 12))
    night = noon.union(_order_rows(spark, [3], dt.datetime(2024, 5, 1, 23)))
    specs, store = [models.BY_NAME["HUB_ORDER"]], VaultStore(spark, str(tmp_path / "vault"))
    assert refresh_incremental(specs, {"RAW_ORDERS": noon.limit(0)}, store) == []
    assert store.read("HUB_ORDER").count() == 0
    assert refresh_incremental(specs, {"RAW_ORDERS": noon}, store) == [dt.date(2024, 5, 1)]
    assert refresh_incremental(specs, {"RAW_ORDERS": night}, store) == []
    assert {r["ORDER_ID"] for r in store.read("HUB_ORDER").collect()} == {1, 2, 3}


def test_days_delivered_after_their_successors_are_loaded(spark, tmp_path):
    first, late, last = (_order_rows(spark, [n], dt.datetime(2024, 5, n, 12)) for n in (1, 2, 3))
    specs, store = [models.BY_NAME["HUB_ORDER"]], VaultStore(spark, str(tmp_path / "vault"))
    assert refresh_incremental(specs, {"RAW_ORDERS": first.union(last)}, store) == [dt.date(2024, 5, 1), dt.date(2024, 5, 3)]
    everything = {"RAW_ORDERS": first.union(late).union(last)}
    assert refresh_incremental(specs, everything, store, days_per_pass=31) == [dt.date(2024, 5, 2)]
    assert {r["ORDER_ID"] for r in store.read("HUB_ORDER").collect()} == {1, 2, 3}
    assert refresh_incremental(specs, everything, store) == []

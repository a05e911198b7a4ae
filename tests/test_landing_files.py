"""Files of a landing folder: checked in tasks, recorded, and quarantined while streaming."""

import pytest
from pyspark.sql import functions as F

from fixtures import orders, sources
from hashvault.plans import models
from hashvault.plans.refresh import refresh_full, stored_row_keys
from hashvault.plans.store import VaultStore
from hashvault.sources import landing
from hashvault.sources.landing import LandingZone, SchemaMismatch
from hashvault.streaming.landing_files import FILE_LOG, refresh_from_files

SPECS = [models.HUB_ORDER, models.HUB_STORE, models.SAT_ORDER_DETAILS]


@pytest.fixture
def rows(spark):
    return orders(spark).withColumn("CUSTOMER_ID", F.col("CUSTOMER_ID").cast("long"))


@pytest.fixture
def zone(spark, scratch):
    return LandingZone(spark, f"{scratch}/landing zone+1", suffix="", checked=f"{scratch}/checked")


def deliver(zone, rows, name=""):
    rows.coalesce(1).write.mode("append").parquet(f"{zone.path('RAW_ORDERS')}/{name}".rstrip("/"))


def test_many_files_are_checked_once(spark, scratch, zone, rows, monkeypatch):
    for _ in range(3):
        deliver(zone, rows)
    looked_at, check = [], landing.check_files

    def counting(files, *args, **kwargs):
        looked_at.append(files.count())
        return check(files, *args, **kwargs)

    monkeypatch.setattr(landing, "check_files", counting)
    again = lambda: LandingZone(spark, zone.root, suffix="", checked=zone.checked)
    assert zone.read("RAW_ORDERS").count() == 3 * rows.count()
    again().verify("RAW_ORDERS")
    deliver(zone, rows)
    again().verify("RAW_ORDERS")
    assert looked_at == [3, 0, 1]
    deliver(zone, rows.drop("STORE_KEY"))
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="missing column STORE_KEY in .*landing zone"):
            again().verify("RAW_ORDERS")


def test_misfits_are_set_aside(spark, scratch, zone, rows):
    store = VaultStore(spark, f"{scratch}/vault", 4)
    run = lambda: refresh_from_files(zone, SPECS, store, f"{scratch}/checkpoint").awaitTermination()
    log = lambda: {r["path"].split("/")[-2]: tuple(r)[1:] for r in store.read(FILE_LOG).collect()}
    more = rows.withColumn("ORDER_ID", F.col("ORDER_ID") + 1)
    deliver(zone, rows, "1")
    deliver(zone, more.withColumn("EXTRA", F.lit(1)).select(*reversed(rows.columns), "EXTRA"), "2")
    deliver(zone, more.withColumn("RECORD_SOURCE", F.lit("x")), "3")
    with open(f"{zone.path('RAW_ORDERS')}/2/broken.parquet", "w") as file:
        file.write("not what it says")
    run()
    found = {(r["path"].split("/")[-2], r["STATUS"], r["PROBLEM_COLUMN"], r["FILE_ROWS"], r["KEYS_ADDED"]) for r in store.read(FILE_LOG).collect()}
    assert found == {
        ("1", "ACCEPTED", None, 6, 3),
        # 101, 102 and 103, of which the first file has two.
        ("2", "ACCEPTED", None, 6, 1),
        ("2", "QUARANTINED", None, None, 0),
        ("3", "QUARANTINED", "RECORD_SOURCE", 6, 0),
    }
    full = VaultStore(spark, f"{scratch}/full")
    refresh_full(SPECS, sources(spark) | {"RAW_ORDERS": rows.union(more)}, full)
    keys = lambda s: sorted(map(tuple, stored_row_keys(SPECS, s).collect()), key=repr)
    assert keys(store) == keys(full)
    # Nothing new, then a file that adds nothing, then the whole folder under a new checkpoint.
    run()
    deliver(zone, rows, "4")
    run()
    assert log()["4"] == (6, "ACCEPTED", None, None, 0)
    refresh_from_files(zone, SPECS, store, f"{scratch}/other").awaitTermination()
    assert store.read(FILE_LOG).count() == 5 and keys(store) == keys(full)

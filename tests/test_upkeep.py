"""Scheduled runs, moving to other hashes, JSON models and interrupted work on stored tables."""

import datetime as dt
import hashlib
import json

import fixtures
import pytest
from pyspark.sql import functions as F
from hashvault.jobs.builds import build_model
from hashvault.plans import models, runs, store as stores
from hashvault.plans.refresh import apply_batch, refresh_full, stored_row_keys
from hashvault.plans.runs import scheduled_run
from hashvault.plans.spec import rows_from_json, specs_from_rows, validate_rows
from hashvault.plans.store import VaultStore
from hashvault.sources.landing import LandingZone


@pytest.fixture
def sources(spark):
    return fixtures.sources(spark)


def keys(store, specs=models.RAW_VAULT):
    return sorted(map(tuple, stored_row_keys(specs, store).collect()), key=repr)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_runs_add_what_landed_since_the_last(spark, sources, scratch):
    store, full = VaultStore(spark, f"{scratch}/runs", 4), VaultStore(spark, f"{scratch}/full")
    moments = ["2024-01-02 08:30:00", "2024-01-02 12:00:00", "2024-01-03 08:30:00", "2024-01-03 08:31:00"]
    for moment in moments:
        scheduled_run(models.RAW_VAULT, sources, store, moment, tests=[("HUB_ORDER", "ORDER_ID")])
    log = scheduled_run(models.RAW_VAULT, sources, store, "2024-01-05 00:00:00", all_landed=True)
    refresh_full(models.RAW_VAULT, sources, full)
    assert keys(store) == keys(full)
    rows = {(str(r["RUN_TS"]), r["TABLE_NAME"]): (r["ROWS_ADDED"], r["ROWS_STORED"]) for r in log.collect()}
    assert len(rows) == log.count() == 5 * 9
    assert [rows[moment, "HUB_ORDER"] for moment in moments] == [(1, 1), (0, 1), (0, 1), (0, 1)]
    assert rows[moments[2], "SAT_ORDER_DETAILS"] == (1, 2)
    loads = {str(r[0]) for r in store.read("HUB_ORDER").select("LOAD_TS").distinct().collect()}
    assert loads == {moments[0], "2024-01-05 00:00:00"}
    # A repeated run and one out of order add nothing and are not logged again.
    for moment in ("2024-01-05 00:00:00", moments[0]):
        assert scheduled_run(models.RAW_VAULT, sources, store, moment).count() == 5 * 9
    assert store.read(runs.TEST_LOG).where("STATUS = 'PASS'").count() == 4


def test_run_that_stopped_is_finished(spark, sources, scratch, monkeypatch):
    store = VaultStore(spark, f"{scratch}/runs", 4)
    scheduled_run(models.RAW_VAULT, sources, store, "2024-01-02 08:30:00")
    whole, some = runs.apply_batch, models.RAW_VAULT[:4]

    def stopped(specs, *args, **kwargs):
        whole(some, *args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(runs, "apply_batch", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        scheduled_run(models.RAW_VAULT, sources, store, "2024-02-02 00:00:00")
    monkeypatch.setattr(runs, "apply_batch", whole)
    log = scheduled_run(models.RAW_VAULT, sources, store, "2024-02-02 00:00:00").where("RUN_TS > '2024-02-01'")
    assert {r["TABLE_NAME"]: (r["ROWS_ADDED"], r["ROWS_STORED"]) for r in log.collect()}["HUB_ORDER"] == (2, 3)


# A made-up model with entities out of order, two-part source names and a satellite that
# repeats its key.
MODEL = {
    "entities": [
        {"name": "SAT_THING", "columns": [{"name": "id", "isBusinessKey": True}, {"name": "colour"}], "meta": {"dv_type": "satellite", "parent_hub": "HUB_THING", "source_table": "x.Things"}},
        {"name": "HUB_THING", "columns": [{"name": "id", "isBusinessKey": True}], "meta": {"dv_type": "hub", "source_table": "x.THINGS", "tags": ["new"]}},
        {"name": "LINK_THING_MAKER", "columns": [{"name": "id", "isBusinessKey": True}, {"name": "maker", "isBusinessKey": True}], "meta": {"dv_type": "link", "source_table": "things"}},
    ]
}


def test_vault_from_json_over_new_sources(spark, scratch):
    rows = [(1, "red", "a"), (1, "red", None), (1, None, "a"), (None, "blue", "b"), (2, "", "b")]
    spark.createDataFrame(rows, "id int, colour string, maker string").write.parquet(f"{scratch}/landing/things.parquet")
    store = VaultStore(spark, f"{scratch}/vault")
    specs = build_model(LandingZone(spark, f"{scratch}/landing"), rows_from_json(json.dumps(MODEL)), store)
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest()
    assert keys(store, specs) == sorted(
        [("HUB_THING", md5("1"), None), ("HUB_THING", md5("2"), None), ("LINK_THING_MAKER", md5("1|a"), None), ("LINK_THING_MAKER", md5("2|b"), None)]
        + [("SAT_THING", md5("1"), md5("red")), ("SAT_THING", md5("1"), md5("")), ("SAT_THING", md5("2"), md5(""))],
        key=repr,
    )
    assert {s.name: s.tags for s in specs}["HUB_THING"] == ("new",)


def test_faulty_json_models(spark, scratch):
    for document in ("[]", '{"entities": 3}', '{"entities": [{"columns": []}]}', '{"entities": [{"name": "HUB_A", "columns": [{}]}]}'):
        with pytest.raises(ValueError):
            rows_from_json(document)
    twice = {"entities": MODEL["entities"] + MODEL["entities"][:1]}
    with pytest.raises(ValueError, match="more than once"):
        rows_from_json(json.dumps(twice))
    # Nothing is built when a source is missing.
    store = VaultStore(spark, f"{scratch}/vault")
    with pytest.raises(ValueError, match="names no raw table"):
        build_model(LandingZone(spark, f"{scratch}/nothing"), rows_from_json(json.dumps(MODEL)), store)
    assert not store.exists("HUB_THING")


def test_json_and_table_descriptions_agree():
    def column(name, key):
        return {"name": name, "isBusinessKey": True} if key else {"name": name}

    document = {
        "entities": [
            {"name": s.name, "columns": [column(c, s.kind != "satellite") for c in s.payload or s.keys], "meta": {"dv_type": s.kind, "source_table": s.source, "parent_hub": s.parent, "tags": s.tags}}
            for s in models.RAW_VAULT
        ]
    }
    rows = rows_from_json(json.dumps(document))
    columns = {t: fixtures_schema.fieldNames() for t, fixtures_schema in zip(("RAW_CUSTOMERS", "RAW_ORDERS", "RAW_PRODUCTS"), (fixtures.CUSTOMER_SCHEMA, fixtures.ORDER_SCHEMA, fixtures.PRODUCT_SCHEMA))}
    assert all(valid for _, valid, _ in validate_rows(rows, columns))
    assert tuple(specs_from_rows(rows)) == models.RAW_VAULT


def test_half_written_layout_refuses_appends(spark, sources, scratch, monkeypatch):
    spec = models.HUB_ORDER
    VaultStore(spark, scratch, 4).write(sources["RAW_ORDERS"], spec.name, ["ORDER_ID"])

    def stopped(self, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stores.VaultStore, "_save", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        VaultStore(spark, scratch, 8).write(sources["RAW_ORDERS"], spec.name, ["ORDER_ID"])
    monkeypatch.undo()
    with pytest.raises(RuntimeError, match="half written"):
        VaultStore(spark, scratch).append(sources["RAW_ORDERS"], spec.name, ["ORDER_ID"])
    VaultStore(spark, scratch, 8).write(sources["RAW_ORDERS"], spec.name, ["ORDER_ID"])
    assert VaultStore(spark, scratch).stored_buckets(spec.name) == 8

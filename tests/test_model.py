import pytest

from hashvault.plans import models
from hashvault.plans.spec import specs_from_model, specs_from_rows, validate_rows
from hashvault.sources.landing import RAW_SCHEMAS

COLUMNS = {name: schema.fieldNames() for name, schema in RAW_SCHEMAS.items()}

GOOD = [
    {"ENTITY_NAME": "HUB_ORDER", "DV_TYPE": "hub", "SOURCE_TABLE": "A.B.RAW_ORDERS", "PARENT_HUB": None,
     "BUSINESS_KEYS": ["ORDER_ID"], "PAYLOAD_COLUMNS": [], "TAGS": ["hub"], "TARGET_LAG_HOURS": 24},
    {"ENTITY_NAME": "SAT_ORDER_DETAILS", "DV_TYPE": "satellite", "SOURCE_TABLE": "A.B.RAW_ORDERS",
     "PARENT_HUB": "HUB_ORDER", "BUSINESS_KEYS": [], "PAYLOAD_COLUMNS": ["ORDER_STATE"], "TAGS": [],
     "TARGET_LAG_HOURS": 24},
]


def verdicts(rows):
    return {n: (ok, p) for n, ok, p in validate_rows(rows, COLUMNS)}


def test_good_model_is_valid_and_builds_specs():
    assert all(ok for ok, _ in verdicts(GOOD).values())
    hub, sat = specs_from_rows(GOOD)
    assert sat.keys == ("ORDER_ID",) and sat.key_hash == "HK_H_HUB_ORDER"
    assert sat.label == "RAW_ORDERS"


@pytest.mark.parametrize(
    "change",
    [
        {"DV_TYPE": "bridge"},
        {"ENTITY_NAME": "SAT_WRONG"},
        {"SOURCE_TABLE": "A.B.RAW_NOTHING"},
        {"BUSINESS_KEYS": ["order_id"]},
        {"BUSINESS_KEYS": []},
        {"BUSINESS_KEYS": ["HK_ORDER"]},
    ],
)
def test_bad_hub_rows_are_reported(change):
    row = dict(GOOD[0], **change)
    ok, problem = verdicts([row, GOOD[1]])[row["ENTITY_NAME"]]
    assert not ok and problem


@pytest.mark.parametrize(
    "change",
    [{"PARENT_HUB": "HUB_NONE"}, {"PAYLOAD_COLUMNS": []}, {"PAYLOAD_COLUMNS": ["LOAD_TS"]}, {"SOURCE_TABLE": "A.B.RAW_PRODUCTS"}],
)
def test_bad_satellite_rows_are_reported(change):
    row = dict(GOOD[1], **change)
    ok, problem = verdicts([GOOD[0], row])["SAT_ORDER_DETAILS"]
    assert not ok and problem


def test_link_needs_two_keys():
    row = {"ENTITY_NAME": "LINK_X", "DV_TYPE": "link", "SOURCE_TABLE": "RAW_ORDERS", "PARENT_HUB": None,
           "BUSINESS_KEYS": ["ORDER_ID"], "PAYLOAD_COLUMNS": [], "TAGS": [], "TARGET_LAG_HOURS": 24}
    assert not verdicts([row])["LINK_X"][0]


def test_model_table_gives_the_standard_specs(spark, small_dir):
    specs = specs_from_model(spark.read.parquet(f"{small_dir}/vault_entities.parquet"))
    by_name = {s.name: s for s in specs}
    for std in models.RAW_VAULT:
        got = by_name[std.name]
        assert (got.kind, got.keys, got.payload, got.key_hash, got.label, got.unique_key) == (
            std.kind, std.keys, std.payload, std.key_hash, std.label, std.unique_key
        )
        if std.kind == "link":
            assert got.link_hub_hashes == std.link_hub_hashes


def test_record_source_is_the_last_part_as_written():
    row = dict(GOOD[0], SOURCE_TABLE="lake.landing.Raw_Orders")
    (hub,) = specs_from_rows([row])
    assert hub.label == "Raw_Orders" and hub.source_table == "RAW_ORDERS"

"""Hubs and satellites against a brute-force Python build over random dirty rows."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hashvault.operators.entities import hub, satellite

# Made-up values chosen to collide: NULL versus '', pipes, case, blanks, non-ASCII.
KEYS = st.sampled_from([None, "1", "2", " 1", "X", "x", "", "a|b"])
VALUES = st.sampled_from([None, "", "a", "b", "a|b", "b|c", "A", "Ž", " a"])
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES, VALUES), min_size=0, max_size=40)
SCHEMA = "k string, p1 string, p2 string, p3 string"


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def text(values):
    return "|".join("" if v is None else v for v in values)


def nulls_last(values):
    return tuple((v is None, v or "") for v in values)


def expected_satellite(rows):
    best = {}
    for k, *payload in rows:
        if k is None:
            continue
        ident = (md5(text([k])), md5(text(payload)))
        if ident not in best or nulls_last(payload) < nulls_last(best[ident]):
            best[ident] = tuple(payload)
    return sorted((hk, hd, *p) for (hk, hd), p in best.items())


def expected_hub(rows):
    return sorted({(md5(k), k) for k, *_ in rows if k is not None})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_satellite_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = satellite(df, ["k"], ["p1", "p2", "p3"], hash_name="HK", record_source="S", load_ts="2024-06-01 00:00:00")
    got = sorted(tuple(r)[:5] for r in out.collect())
    assert got == expected_satellite(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_hub_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = hub(df, ["k"], hash_name="HK", record_source="S", load_ts="2024-06-01 00:00:00")
    assert sorted((r["HK"], r["k"]) for r in out.collect()) == expected_hub(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_two_text_key_hub_keeps_one_row_per_hash(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = hub(df, ["k", "p1"], hash_name="HK", record_source="S", load_ts="2024-06-01 00:00:00")
    best = {}
    for k, p1, *_ in rows:
        if k is None or p1 is None:
            continue
        h = md5(text([k, p1]))
        if h not in best or nulls_last((k, p1)) < nulls_last(best[h]):
            best[h] = (k, p1)
    assert sorted((r["HK"], r["k"], r["p1"]) for r in out.collect()) == sorted((h, *v) for h, v in best.items())

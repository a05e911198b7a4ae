"""Two time axes, key turnover, vanished keys, record linkage and key discovery against plain
Python versions. All names and values are made up."""

import datetime as dt
import random
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from hashvault.jobs.analysis import KEY_COLUMNS, business_key_candidates
from hashvault.jobs.common import raw_sources
from hashvault.operators.bitemporal import bitemporal
from hashvault.operators.turnover import compare_periods, daily_key_sketches, monthly_turnover
from hashvault.plans import models
from hashvault.plans.extracts import KEY_STATUS, RANGE_DIGESTS, record_extract
from hashvault.plans.store import VaultStore

DAY, HOUR = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)


def test_every_day_as_known_at_every_moment(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 2, None]), rng.choice(["a", "b", "c", None]), DAY + dt.timedelta(rng.randrange(8)), HOUR + dt.timedelta(hours=rng.randrange(12)), "clash")
        for _ in range(60)
    ]
    rows += rows[:10] + [(3, "late", None, HOUR, ""), (3, "only", DAY, None, ""), (4, "one", DAY, HOUR, "")]
    table = spark.createDataFrame(rows, "id int, state string, since date, landed timestamp_ntz, v string").repartition(3)
    found = bitemporal(table, ["id"], "state", "since", "landed").collect()
    assert 3 not in {r["id"] for r in found}
    for key in (1, 2, None, 4):
        for hour in range(-1, 13):
            moment = HOUR + dt.timedelta(hours=hour)
            for offset in range(-1, 9):
                day = DAY + dt.timedelta(offset)
                known = [r for r in rows if r[0] == key and r[2] and r[3] and r[2] <= day and r[3] <= moment]
                # Of equal dates and times the greatest state counts; NULL is the least.
                expected = [max(known, key=lambda r: (r[2], r[3], r[1] or ""))[1]] if known else []
                covers = lambda r: r["VALID_FROM"] <= day and (not r["VALID_TO"] or day < r["VALID_TO"]) and r["KNOWN_FROM"] <= moment and (not r["KNOWN_TO"] or moment < r["KNOWN_TO"])
                assert [r["state"] for r in found if r["id"] == key and covers(r)] == expected
    # Neighbouring stretches differ, and no period is cut in two.
    assert len({tuple(r)[:5] for r in found}) == len(found)
    for a in found:
        assert not any(tuple(a)[:4] == tuple(b)[:4] and a["KNOWN_TO"] == b["KNOWN_FROM"] for b in found if a["KNOWN_TO"])


def test_turnover_from_stored_days(spark, small_dir):
    sources = raw_sources(spark, small_dir)
    sketches = daily_key_sketches(sources, KEY_COLUMNS).checkpoint()
    months = {}
    for name, columns in KEY_COLUMNS.items():
        for column in columns:
            for month, keys in sources[name].groupBy(F.trunc(F.to_date("LANDED_AT"), "month").alias("m")).agg(F.collect_set(column)).collect():
                months[name, column, month] = set(keys)
    found = monthly_turnover(sketches.union(sketches.where("DAY < '2024-02-10'"))).collect()
    assert {tuple(r)[:3] for r in found} >= months.keys()
    for r in found:
        before = months.get((r[0], r[1], (r["MONTH"] - dt.timedelta(1)).replace(day=1)), set())
        now = months.get(tuple(r)[:3], set())
        for estimate, exact in ((r["KEYS"], now), (r["NEW_KEYS"], now - before), (r["LOST_KEYS"], before - now)):
            assert abs(estimate - len(exact)) <= 0.05 * len(now | before)
    halves = compare_periods(sketches, F.col("DAY") < "2024-02-15", F.col("DAY") >= "2024-02-15").where("COLUMN_NAME = 'ORDER_ID'").first()
    split = lambda op: {r[0] for r in sources["RAW_ORDERS"].where(f"ORDER_ID IS NOT NULL AND LANDED_AT {op} '2024-02-15'").select("ORDER_ID").distinct().collect()}
    early, late = split("<"), split(">=")
    assert abs(halves["LOST_KEYS"] - len(early - late)) <= 0.05 * len(early | late)


@pytest.mark.parametrize("pushed", [0, 1000])
def test_keys_that_vanish_and_return(spark, scratch, monkeypatch, pushed):
    monkeypatch.setattr("hashvault.plans.extracts.PUSHED_RANGES", pushed)
    store, specs = VaultStore(spark, scratch), [models.HUB_PRODUCT, models.HUB_SUPPLIER]
    extracts = [[1, 2, 3, 3, None], [2, 3, 4], [], [1, 4], [1, 4]]
    day = lambda n: dt.date(2024, 1, 1 + n)
    for number, products in enumerate(extracts):
        table = spark.createDataFrame([(p, 7) for p in products], "PRODUCT_ID long, SUPPLIER_ID long")
        record_extract(specs, {"RAW_PRODUCTS": table}, store, day(number))
        if number == 1:
            # Repeating an extract, also one that stopped before its digests were written.
            record_extract(specs, {"RAW_PRODUCTS": table}, store, day(number))
            digests = store.read(RANGE_DIGESTS).where(F.col("EXTRACT_DAY") < day(1)).toPandas()
            store.write(spark.createDataFrame(digests, store.read(RANGE_DIGESTS).schema), RANGE_DIGESTS)
            record_extract(specs, {"RAW_PRODUCTS": table}, store, day(number))
    names = {r["h"]: r["id"] for r in spark.range(9).select("id", F.md5(F.col("id").cast("string")).alias("h")).collect()}
    found = sorted((r["TABLE_NAME"], names[r["ROW_KEY"]], r["STATUS_FROM"].day - 1, r["STATUS"]) for r in store.read(KEY_STATUS).collect())
    expected = []
    for table, key in [("HUB_PRODUCT", k) for k in (1, 2, 3, 4)] + [("HUB_SUPPLIER", 7)]:
        before = False
        for number, products in enumerate(extracts):
            there = key in products if table == "HUB_PRODUCT" else bool(products)
            if there != before:
                expected.append((table, key, number, "PRESENT" if there else "DELETED"))
            before = there
    assert found == expected


def plain_keys(rows, names):
    """Exact and near sets by counting all of them."""
    rows = set(rows)
    misses = {}
    for size in range(1, len(names) + 1):
        for places in combinations(range(len(names)), size):
            values = {tuple(r[p] for p in places) for r in rows}
            misses[places] = len(rows) - sum(None not in v for v in values)
    inside = lambda s, kinds: any(set(t) < set(s) for t in kinds)
    exact = {s for s, n in misses.items() if n == 0}
    near = {s for s, n in misses.items() if 0 < n <= 0.01 * len(rows) and not inside(s, exact)}
    kept = {s for s in exact if not inside(s, exact)} | {s for s in near if not inside(s, near)}
    return len(rows), {(tuple(names[p] for p in s), misses[s]) for s in kept} if rows else set()


def test_keys_of_given_tables(spark, small_dir):
    found = {(r["TABLE_NAME"], r["KEY_COLUMNS"], r["MISSES"]) for r in business_key_candidates(spark, small_dir).collect()}
    for table in ("customer", "supplier", "part", "orders", "lineitem"):
        relation = duckdb.sql(f"SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
        places = [i for i, kind in enumerate(relation.types) if str(kind) != "DOUBLE"]
        rows = [tuple(r[i] for i in places) for r in relation.fetchall()]
        _, expected = plain_keys(rows, [relation.columns[i] for i in places])
        assert {f[1:] for f in found if f[0] == table} == {(",".join(s), n) for s, n in expected}

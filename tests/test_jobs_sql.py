"""Each packaged job against its plain-SQL statement, run by DuckDB over the same files."""

import decimal
import math
import os

import duckdb
import pytest

from hashvault.jobs import analysis, scripts, tables
from hashvault.jobs.common import job_sql

VIEWS = ["raw_customers", "raw_orders", "raw_products", "vault_entities", "events", "part", "supplier", "lineitem"]


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def run_sql(folder, sql):
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def test_preview_is_ten_rows_of_the_table(spark, small_dir):
    preview = tables.preview_sat_order_details(spark, small_dir)
    full = {tuple(r) for r in tables.sat_order_details(spark, small_dir).collect()}
    rows = [tuple(r) for r in preview.collect()]
    assert len(rows) == len(set(rows)) == min(10, len(full)) and set(rows) <= full


def test_approx_counts_within_five_percent(spark, small_dir):
    got = {(r["SOURCE_NAME"], r["COLUMN_NAME"]): r["APPROX_KEYS"] for r in analysis.approx_key_counts(spark, small_dir).collect()}
    con = duckdb.connect()
    for (source, column), approx in got.items():
        exact = con.sql(
            f"SELECT count(DISTINCT {column}) FROM read_parquet('{small_dir}/{source.lower()}.parquet')"
        ).fetchall()[0][0]
        assert abs(approx - exact) <= 0.05 * exact
    assert len(got) == 7


def test_create_satellite_script_counts(spark, small_dir):
    run = scripts.run_create_satellite(spark, small_dir)
    got = {r["TABLE_NAME"]: r["ROWS"] for r in run.result.collect()}
    _, expected = run_sql(small_dir, job_sql("script_row_counts"))
    assert got == dict(expected)
    assert {r["TABLE_NAME"] for r in run.reports["stored tables"].collect()} == set(got)

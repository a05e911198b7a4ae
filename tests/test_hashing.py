import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashvault.functions.hashing import (
    hash_columns,
    hash_text,
    normalize_algorithm,
    packed,
    text_is_injective,
    with_hash,
)


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def one(spark, values, schema, expr):
    return spark.createDataFrame([values], schema).select(expr.alias("h")).first()["h"]


@pytest.mark.parametrize(
    "values,schema,text",
    [
        ((None,), "a string", ""),
        (("",), "a string", ""),
        ((1,), "a bigint", "1"),
        (("1",), "a string", "1"),
        ((1, 2), "a bigint, b bigint", "1|2"),
        ((2, 1), "a bigint, b bigint", "2|1"),
        ((None, None), "a string, b string", "|"),
        (("a", None, "b"), "a string, b string, c string", "a||b"),
        (("a|b", "c"), "a string, b string", "a|b|c"),
        (("a", "b|c"), "a string, b string", "a|b|c"),
        (("Žofie",), "a string", "Žofie"),
        ((100, 1), "a bigint, b bigint", "100|1"),
    ],
)
def test_known_md5_digests(spark, values, schema, text):
    cols = [f.name for f in T._parse_datatype_string(schema).fields]
    assert one(spark, values, schema, hash_columns(cols)) == md5(text)
    assert one(spark, values, schema, hash_text(cols)) == text


def test_decimal_and_date_text(spark):
    import datetime as dt
    from decimal import Decimal

    row = (dt.date(2024, 1, 2), Decimal("10.50"), "OPEN")
    schema = "d date, p decimal(12,2), s string"
    assert one(spark, row, schema, hash_text(["d", "p", "s"])) == "2024-01-02|10.50|OPEN"
    assert one(spark, row, schema, hash_columns(["d", "p", "s"])) == "54b8694f972cc0618abac9073056585a"


def test_customer_state_digest(spark):
    row = ("Ann", "Lee", "ann@example.com", "Oslo", "NO")
    schema = "a string, b string, c string, d string, e string"
    assert one(spark, row, schema, hash_columns(list("abcde"))) == "79b8f96e17da17ac17cf3f4783e0c2dc"


def test_other_algorithms(spark):
    assert one(spark, ("1",), "a string", hash_columns(["a"], "SHA1")) == (
        "356a192b7913b04c54574d18c28d46e6395428ab"
    )
    assert one(spark, ("1",), "a string", hash_columns(["a"], "sha-256")) == (
        "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    )


@pytest.mark.parametrize("bad", ["CRC32", "SHA512", "", "md4"])
def test_only_allowed_algorithms(bad):
    with pytest.raises(ValueError):
        normalize_algorithm(bad)


def test_column_expressions_accepted(spark):
    df = spark.createDataFrame([(" x ",)], "a string")
    got = with_hash(df, [F.trim("a")], "h").first()["h"]
    assert got == md5("x")


def test_injectivity_rule():
    schema = T.StructType(
        [
            T.StructField("i", T.LongType()),
            T.StructField("d", T.DateType()),
            T.StructField("s", T.StringType()),
            T.StructField("t", T.StringType()),
            T.StructField("f", T.DoubleType()),
        ]
    )
    assert text_is_injective(schema, ["i", "d"], non_null=False)
    assert text_is_injective(schema, ["i", "s"], non_null=True)
    assert not text_is_injective(schema, ["i", "s"], non_null=False)
    assert not text_is_injective(schema, ["s", "t"], non_null=True)
    assert not text_is_injective(schema, ["f"], non_null=True)


def test_packed_hashes_are_equal_only_for_equal_texts(spark):
    texts = [md5("a"), md5("a").upper(), md5("b"), "", "ab", "AB", "abc", "0abc", "h1", "\x01", "01", None]
    rows = spark.createDataFrame([(t,) for t in texts * 2], "t string").select("t", packed("t").alias("p"))
    assert rows.distinct().count() == rows.select("p").distinct().count() == len(texts)
    assert len(rows.where(F.col("t") == md5("a")).first()["p"]) == 17

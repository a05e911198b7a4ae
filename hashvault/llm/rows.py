"""Helpers for rows of a corpus: saving them between jobs and telling them apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashvault.session import new_run_dir

# Joins between documents and what was found out about them use both columns.
ROW_KEY = ["id", "text_hash"]


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read from there, so that
    later jobs don't compute them again and a lost executor costs nothing. The files go when
    the application ends."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, "rows"))
    df.write.parquet(path.toString())
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(path.toString())


def row_key() -> tuple[Column, Column]:
    """A key without nulls that also tells apart different texts of one doc_id."""
    number = F.col("doc_id").cast("long")
    # Rows without an id differ from those with id 0 by their hash.
    return F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64("text", number.isNull()).alias("text_hash")


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id and text with the row key."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), *row_key(), F.col("text").cast("string").alias("text"))


def joined_with_counts(rows: DataFrame, counted: DataFrame, key: list[str], part: float = 0.001) -> DataFrame:
    """Inner join of `rows` with `counted`, which has one row per key and says in `count` how
    many of `rows` hold it. Keys with at least `part` of all counted rows (1 / part of them at
    most) are broadcast, so that their rows stay spread over all tasks."""
    names = [c for c in counted.columns if c not in key]
    whole = counted.agg((F.sum("count") * part).alias("least"))
    hot = counted.join(F.broadcast(whole)).where("count >= least").select(*key, F.struct(*names).alias("hot"))
    marked = rows.join(F.broadcast(hot), key, "left")
    # Rows that have found their key go to random places, where nothing matches them.
    spread = F.when(F.col("hot").isNotNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0)).alias("spread")
    rest = counted.select(*key, F.struct(*names).alias("cold"), F.lit(0).cast("long").alias("spread"))
    found = marked.select(*rows.columns, "hot", spread).join(rest, [*key, "spread"], "left")
    return found.select(*rows.columns, F.coalesce("hot", "cold").alias("found")).where("found IS NOT NULL").select(*rows.columns, "found.*")

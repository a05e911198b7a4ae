"""Mixing sources to target weights.

Every source gets a target number of words from its weight, at most a fixed multiple of
what it has. The mix takes whole documents: full passes over a source first, then part of
a pass, drawn as random blocks of documents until the target is met. A splitting tree
deals the drawn blocks out to output shards: at each fork a multivariate hypergeometric
draw says how many blocks of each source go left, so every shard is a fair sample of the
whole mix while each source's block count stays exact. A shard finds its own blocks by
walking down the tree, so shards are worked out in parallel and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashvault.llm.rows import saved

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0
SHARD_WORDS = 5_000_000
SOURCE_BLOCKS = 4096
SEED = 20240601
MIX_ORDER = ("mix_shard", "mix_place")

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Shares `total` by weight; what a source cannot use (over `most` times its size) is
    shared again among the others until no target is above its limit."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, found, free = most * sizes, np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        found[free] = (total - found[~free].sum()) * weights[free] / weights[free].sum()
        over = free & (found >= limits)
        if not over.any():
            break
        found[over] = limits[over]
        free &= ~over
    return np.minimum(np.maximum(found, 0), limits)


def _source_targets(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its rank by name (null last), size and target. Sources are few,
    so their sizes are worked on in one place."""
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    found = found.sort_values("source", key=lambda c: c.map(lambda s: (s is None, s or "")), ignore_index=True)
    own = np.resize(np.asarray(weights, float), len(found))
    found["target"] = targets(found["source_size"].to_numpy(float), own, share * found["source_size"].sum(), most)
    table = [(s, i, int(z), float(t)) for i, (s, z, t) in enumerate(zip(found["source"], found["source_size"], found["target"]))]
    return rows.sparkSession.createDataFrame(table, "source string, rank int, source_size long, target double")


def _part_of_a_pass(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """row_id of the documents that the last, partial pass over each source takes."""
    wanted = sources.select("rank", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")).where("rest >= 1")
    blocks = rows.groupBy("rank", "block").agg(F.sum("size").alias("block_size"))
    in_order = Window.partitionBy("rank").orderBy("block")
    # At most SOURCE_BLOCKS rows a source.
    blocks = blocks.join(wanted, "rank").withColumn("before", F.sum("block_size").over(in_order) - F.col("block_size"))
    blocks = blocks.where("before < rest").withColumn("whole", F.expr("before + block_size <= rest"))
    reached = rows.join(blocks, ["rank", "block"])
    # The block that crosses the target gives documents while they fit.
    in_block = Window.partitionBy("rank").orderBy("order", "row_id")
    crossing = reached.where("NOT whole").withColumn("sum", F.sum("size").over(in_block)).where("before + sum <= rest")
    taken = saved(reached.where("whole").select("row_id", "rank", "size").union(crossing.select("row_id", "rank", "size")))
    # Single documents close what gap is left: each time the largest that still fits.
    for _ in range(4):
        gaps = wanted.join(taken.groupBy("rank").agg(F.sum("size").alias("has")), "rank", "left").select(
            "rank", (F.col("rest") - F.coalesce("has", F.lit(0))).alias("gap")
        )
        fits = rows.join(gaps, "rank").where("size > 0 AND size <= gap").join(taken, "row_id", "left_anti")
        best = fits.groupBy("rank").agg(F.max(F.struct("size", "order", "row_id")).alias("best"))
        more = saved(best.select("best.row_id", "rank", "best.size"))
        if more.isEmpty():
            break
        taken = taken.union(more)
    return taken.select("row_id")


def shard_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of every source one shard gets, and how many the shards before it get,
    by walking down the splitting tree to the shard."""
    own, first, low, high = quotas.copy(), np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draws = int(own.sum()) * (middle - low) // (high - low)
        fork = np.random.default_rng([seed, low, high])
        left = fork.multivariate_hypergeometric(own, draws, method="marginals")
        if shard < middle:
            own, high = left, middle
        else:
            own, first, low = own - left, first + left, middle
    return own, first


def _shard_blocks(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """rank, number and shard of every drawn block; number counts a source's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                own, first = shard_quotas(quotas, shard, shards, seed)
                rank = np.repeat(np.arange(len(own)), own)
                number = np.arange(len(rank)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(first, own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank.astype(np.int32)), pa.array(number), pa.array(np.full(len(rank), shard))], names=["rank", "number", "shard"]
                )

    return spark.range(shards).mapInArrow(run, "rank int, number long, shard long")


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MOST_PASSES,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Plans a mix of `documents` (doc_id, text, source); returns (rows, draws).

    `rows` has every input row with row_id, doc_id, text_hash, size (words), source_size
    and target. `draws` has one row per document and pass that the mix takes: row_id,
    shard and place, the random order inside the shard. The sources, by code point with
    null last, take the weights in turn. Together they get `share` times all words, none
    more than `most` times its own. Null and blank texts have no words and are taken only
    with full passes. Repeated rows are rows of their own. Other columns are not used.
    """
    spark = documents.sparkSession
    draw = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"), F.lit(seed))
    rows = saved(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(draw, F.lit(SOURCE_BLOCKS)).alias("block"),
            draw.alias("order"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    sources = _source_targets(rows, weights, share, most).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop("source")
    full = rows.where("passes > 0").select("row_id", "rank", "block", "order", F.explode(F.sequence(F.lit(1), "passes")).alias("pass"))
    part = rows.join(_part_of_a_pass(rows, sources), "row_id").select("row_id", "rank", "block", "order", F.lit(0).alias("pass"))
    taken = full.union(part)

    # Blocks of a source are numbered in a random order; the tree deals the numbers out.
    shuffled = Window.partitionBy("rank").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block", "pass")
    blocks = saved(taken.select("rank", "block", "pass").distinct().withColumn("number", F.row_number().over(shuffled).cast("long") - 1))
    drawn = {r["rank"]: r["count"] for r in blocks.groupBy("rank").count().collect()}
    quotas = np.array([drawn.get(rank, 0) for rank in range(sources.count())], dtype=np.int64)
    words = rows.agg(F.sum("size")).first()[0] or 0
    shards = max(1, round(share * words / shard_words))
    dealt = blocks.join(_shard_blocks(spark, quotas, shards, seed), ["rank", "number"]).select("rank", "block", "pass", "shard")
    draws = taken.join(dealt, ["rank", "block", "pass"]).select(
        "row_id", "shard", F.xxhash64("order", "pass", F.lit(seed)).alias("place")
    )
    return rows.select("row_id", "doc_id", "text_hash", "size", "source_size", "target"), draws


def mixed_documents(documents: DataFrame, with_order: bool = False, **settings) -> DataFrame:
    """The mixed corpus: documents with all their columns, each as often as it is drawn,
    partitioned by shard and in random order inside a shard. With `with_order` the columns
    of MIX_ORDER follow, by which stored rows can be sorted again. Takes mix()'s settings.
    Rows that repeat both doc_id and text are drawn together, each equally often."""
    rows, draws = mix(documents, **settings)
    drawn = rows.join(draws, "row_id").groupBy("doc_id", "text_hash").agg(
        F.countDistinct("row_id").alias("repeats"), F.sort_array(F.collect_list(F.struct("place", "shard"))).alias("draws")
    )
    own_draws = F.filter("draws", lambda draw, number: number % F.col("repeats") == 0)
    plan = drawn.select("doc_id", "text_hash", F.explode(own_draws).alias("draw"))
    plan = saved(plan.select(F.struct("doc_id", "text_hash", "draw").alias("mix_plan")))
    spot = plan["mix_plan"]
    same = documents["doc_id"].cast("long").eqNullSafe(spot["doc_id"]) & F.xxhash64(documents["text"]).eqNullSafe(spot["text_hash"])
    joined = documents.join(plan, same)
    in_order = [spot["draw"]["shard"], spot["draw"]["place"]]
    order = [column.alias(name) for column, name in zip(in_order, MIX_ORDER)] if with_order else []
    return joined.repartition(in_order[0]).sortWithinPartitions(*in_order).select(*(documents[c] for c in documents.columns), *order)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document in the folder the mix takes, repeats counted, and the
    output shards that its draws went to."""
    rows, draws = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    dealt = draws.groupBy("row_id").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    shards = F.coalesce("shards", F.array().cast("array<long>"))
    return rows.join(dealt, "row_id", "left").select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(shards)).alias("taken"), shards.alias("shards"))

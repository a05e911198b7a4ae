"""Hard negatives for contrastive training, found with R-trees over the embedding vectors.

Vectors are packed sort-tile-recursively: Spark's range partitioning cuts them into tiles
along the first coordinate, and the task of a tile packs its rows along the coordinates that
spread most, into leaves and boxes of boxes. A box's smallest and largest value in each
coordinate bound the inner product of an anchor with anything inside. Each anchor opens its
most promising boxes first and leaves out those that lie outside its score windows or
strictly below the last place of a full list, so nothing that counts is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashvault.llm.rows import saved

# Rows in a leaf, boxes in a larger box, coordinates of all rows in a tile (about 15,000 rows
# of 64), anchors searched at once, and anchors that one task takes to a tile.
LEAF, FAN, TILE_VALUES, TOGETHER, PART_ANCHORS = 64, 16, 1_000_000, 256, 100_000

_ANY = np.int64(1) << 62


@dataclass
class Tree:
    """Rows in packed order and the boxes over them. Box b holds the rows (leaves) or boxes
    first[b]:last[b]; the root comes last."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaves: int


def _packed(vectors: np.ndarray, order: np.ndarray, sorts: int) -> np.ndarray:
    """`order` sorted by the widest coordinate, cut into slabs of whole leaves, each of them
    packed by further coordinates."""
    leaves = -(-len(order) // LEAF)
    if leaves <= 1 or not sorts:
        return order
    own = vectors[order]
    order = order[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
    slab = LEAF * -(-leaves // round(leaves ** (1 / sorts)))
    return np.concatenate([_packed(vectors, order[a : a + slab], sorts - 1) for a in range(0, len(order), slab)])


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    order = _packed(vectors, np.argsort(ids, kind="stable"), 3 if vectors.shape[1] else 0)
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    first = np.arange(0, len(ids), LEAF)
    last = np.minimum(first + LEAF, len(ids))
    low, high = np.minimum.reduceat(vectors, first), np.maximum.reduceat(vectors, first)
    levels, begin = [(low, high, first, last)], 0
    while len(levels[-1][0]) > 1:
        low, high = levels[-1][:2]
        cuts = np.arange(0, len(low), FAN)
        ends = np.minimum(cuts + FAN, len(low)) + begin
        levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), cuts + begin, ends))
        begin += len(low)
    return Tree(ids, labels, vectors, *(np.concatenate(parts) for parts in zip(*levels)), len(levels[0][0]))


def _best(slot: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The first `count` finds of each slot (higher scores first, then smaller ids) and the
    place of each in its slot."""
    order = np.lexsort((ids, -scores, slot))
    slot, ids, scores = slot[order], ids[order], scores[order]
    starts = np.flatnonzero(np.diff(slot, prepend=-1))
    place = np.arange(len(slot)) - np.repeat(starts, np.diff(np.append(starts, len(slot))))
    keep = place < count
    return slot[keep], ids[keep], scores[keep], place[keep]


def search(
    tree: Tree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For anchor a and its window w, the best `count` other rows of the same (or of another)
    label with a score from low[a, w] to high[a, w]: slot a * windows + w, id and score."""
    windows = low.shape[1]
    least = low.copy()
    found = (np.zeros(0, np.int64),) * 3
    who, box = np.arange(len(ids)), np.full(len(ids), len(tree.low) - 1)
    top, bottom = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
    width = 1
    while True:
        open_ = ((top[:, None] >= least[who]) & (bottom[:, None] <= high[who]) & (low[who] <= high[who])).any(axis=1)
        order = np.flatnonzero(open_)
        order = order[np.lexsort((-np.minimum(top[order], high[who[order]].max(axis=1, initial=-_ANY)), who[order]))]
        who, box, top, bottom = who[order], box[order], top[order], bottom[order]
        if not len(who):
            return found
        starts = np.flatnonzero(np.diff(who, prepend=-1))
        now = np.arange(len(who)) - np.repeat(starts, np.diff(np.append(starts, len(who)))) < width
        width *= 2
        leaf, inner = now & (box < tree.leaves), now & (box >= tree.leaves)

        parts = [found]
        asked = np.flatnonzero(leaf)
        asked = asked[np.argsort(box[asked], kind="stable")]
        for group in np.split(asked, np.flatnonzero(np.diff(box[asked])) + 1) if len(asked) else []:
            rows, own = slice(tree.first[box[group[0]]], tree.last[box[group[0]]]), who[group]
            scores = (vectors[own] @ tree.vectors[rows].T).astype(np.int64)
            fits = ((labels[own][:, None] == tree.labels[rows]) == same) & (ids[own][:, None] != tree.ids[rows])
            fits = fits[:, None] & (scores[:, None] >= least[own][:, :, None]) & (scores[:, None] <= high[own][:, :, None])
            a, w, r = np.nonzero(fits)
            parts.append((own[a] * windows + w, tree.ids[rows][r], scores[a, r]))
        *found, place = _best(*(np.concatenate(column) for column in zip(*parts)), count)
        full = place == count - 1
        least.reshape(-1)[found[0][full]] = found[2][full]

        sizes = (tree.last - tree.first)[box[inner]]
        more = np.repeat(who[inner], sizes)
        inside = np.repeat(tree.first[box[inner]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        a, b = vectors[more] * tree.low[inside], vectors[more] * tree.high[inside]
        rest = ~now
        who, box = np.concatenate([who[rest], more]), np.concatenate([box[rest], inside])
        top = np.concatenate([top[rest], np.maximum(a, b).sum(axis=1)])
        bottom = np.concatenate([bottom[rest], np.minimum(a, b).sum(axis=1)])


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _searched(tiles: DataFrame, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """anchor_id, goal_id, goal_score, vec_id and score of the best `count` rows for each goal
    of every anchor. `anchors` have goals (vec_id, score, low, high); rows of a tile reach its
    task before the anchors do, which then pass by in batches."""
    last_tile, requests = tiles.agg(F.max("tile")).first()[0], anchors.count()
    if last_tile is None or not requests:
        last_tile = 0
    parts = -(-requests // PART_ANCHORS) or 1
    goals = "array<struct<vec_id: bigint, score: bigint, low: bigint, high: bigint>>"
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(last_tile)))
    rows = tiles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("goals", F.lit(None).cast(goals))
    asking = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("tile", everywhere)
    columns = ["tile", "part", "vec_id", "label", "vector", "goals"]
    both = rows.select(*columns).union(asking.select(*columns)).withColumn("cell", F.col("tile").cast("long") * parts + F.col("part"))
    cells = (last_tile + 1) * parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, here = [], None, None
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            asks = batch.column("goals").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(asks) != 0)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
                if begin == end:
                    continue
                if cell[begin] != here:
                    held, tree, here = [], None, cell[begin]
                if not asks[begin]:
                    held.append(batch.slice(begin, end - begin))
                    continue
                if tree is None and not held:
                    continue
                if tree is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    vectors = _matrix(table.column("vector").combine_chunks(), 0)
                    tree = build_tree(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors)
                    held = []
                for at in range(begin, end, TOGETHER):
                    yield _answers(tree, batch.slice(at, min(TOGETHER, end - at)), same, count)

    out = "anchor_id long, goal_id long, goal_score long, vec_id long, score long"
    ordered = both.repartition(cells, "cell").sortWithinPartitions("cell", F.col("goals").isNotNull())
    return ordered.select("cell", "vec_id", "label", "vector", "goals").mapInArrow(run, out)


def _answers(tree: Tree, batch: pa.RecordBatch, same: bool, count: int) -> pa.RecordBatch:
    ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    vectors = _matrix(batch.column("vector"), tree.vectors.shape[1])
    if vectors.shape[1] > tree.vectors.shape[1]:
        # Coordinates that no row of the tile has add nothing.
        vectors = vectors[:, : tree.vectors.shape[1]]
    goals, sizes = batch.column("goals"), np.diff(batch.column("goals").offsets.to_numpy())
    flat = goals.flatten()
    at = np.arange(sizes.max(initial=0)) < sizes[:, None]
    low, high = np.full(at.shape, _ANY), np.full(at.shape, -_ANY)
    low[at], high[at] = flat.field("low").to_numpy(), flat.field("high").to_numpy()
    slot, found, scores = search(tree, ids, labels, vectors, low, high, same, count)
    who, window = slot // max(at.shape[1], 1), slot % max(at.shape[1], 1)
    goal = pa.array((np.cumsum(sizes) - sizes)[who] + window)
    columns = [pa.array(ids[who]), flat.field("vec_id").take(goal), flat.field("score").take(goal), pa.array(found), pa.array(scores)]
    return pa.RecordBatch.from_arrays(columns, names=["anchor_id", "goal_id", "goal_score", "vec_id", "score"])


def _ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The best over all tiles, numbered from 1."""
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows of `embeddings` (vec_id, embedding, label) for which the condition
    holds. Each component becomes the largest integer not above `scale` times its value, and a
    score is the inner product of these integers: exact while it stays below 2**53. An
    anchor's positives are the `positives` best other rows of its label; for each of them the
    best `negatives` rows of other labels are listed whose score is `least` to `most` percent
    of the positive's. Equal scores are ordered by vec_id.

    Rows without an id, label or vector, or with a component that is null or not finite, take
    no part. Rows that repeat a vec_id count once, with the least label and vector. Of vectors
    with different lengths the shorter one ends in zeros. A positive with a negative score has
    no negatives. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )
    size = embeddings.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    # try_element_at gives null for an empty vector.
    tiles = saved(
        rows.repartitionByRange(-(-max(size, 1) // TILE_VALUES), F.try_element_at("vector", F.lit(1)), "vec_id")
        .withColumn("tile", F.spark_partition_id())
        .select("tile", "vec_id", "label", "vector")
    )
    asking = tiles.where(anchors).drop("tile")

    def goal(vec_id, score, low, high) -> Column:
        return F.struct(vec_id.alias("vec_id"), score.alias("score"), low.alias("low"), high.alias("high"))

    anything = goal(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(-int(_ANY)), F.lit(int(_ANY)))
    best = _ranked(_searched(tiles, asking.withColumn("goals", F.array(anything)), True, positives), ["anchor_id"], positives)
    score = F.col("score")
    window = goal(F.col("vec_id"), score, -F.floor(-score * least / 100), F.floor(score * most / 100))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("goals"))
    found = _searched(tiles, saved(asking.join(windows, "vec_id")), False, negatives)
    return _ranked(found, ["anchor_id", "goal_id"], negatives).select(
        "anchor_id",
        F.col("goal_id").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        F.col("goal_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

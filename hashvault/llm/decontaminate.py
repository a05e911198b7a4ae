"""Finding benchmark items inside a corpus by greedy string tiling.

A benchmark item counts as leaked into a document when most of its words can be tiled
with passages of the document, in any order. Tiling starts from seeds: runs of a few
words that a document shares with an item; an item shorter than that is a seed as a whole.
A fixed-size bit table of all seeds, built in Spark, lets each task pass over documents
without any; the others are joined with the items by seed. Only pairs that share enough seeds to reach the wanted coverage are tiled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.rows import ROW_KEY, keyed, row_key, saved
from hashvault.llm.words import list_array, signed, slices, span_hashes, split_words

SEED_WORDS = 5
COVERED_SHARE = 0.75
TABLE_BITS = 22

_TILE = pa.struct([("document_start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])


def _free_windows(marked: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of `size` words none of which is marked."""
    used = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(used[size:] == used[:-size])


def tile(document: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts given as word hashes.

    Repeatedly takes the longest run of words that occurs unmarked in both, marks it in
    both and goes on until no run of `least` words is left. Runs of one length are
    compared by their Karp-Rabin hashes; the longest length comes from a binary search.
    Ties go to the leftmost run of the item, then of the document. Returns tiles as
    (document start, item start, length).
    """
    in_document, in_item = np.zeros(len(document), dtype=bool), np.zeros(len(item), dtype=bool)
    tiles: list[tuple[int, int, int]] = []

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free windows of the item that also occur free in the document, with hashes."""
        a, b = _free_windows(in_document, size), _free_windows(in_item, size)
        hashes_a, hashes_b = span_hashes(document, a, a + size), span_hashes(item, b, b + size)
        shared = np.isin(hashes_b, hashes_a)
        return b[shared], hashes_b[shared], a, hashes_a

    longest = min(len(document), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        longest = low
        starts, wanted, places, hashes = common(longest)
        for start, value in zip(starts.tolist(), wanted):
            if in_item[start : start + longest].any():
                continue
            for place in places[hashes == value].tolist():
                if not in_document[place : place + longest].any():
                    in_document[place : place + longest] = in_item[start : start + longest] = True
                    tiles.append((place, start, longest))
                    break
    return tiles


def _seeds(part: pa.RecordBatch, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of so many words, and the row of each, in the order of rows."""
    words = split_words(part.column("text"), lower=True)
    starts = [words.window_starts(size) for size in sizes]
    hashes = np.concatenate([span_hashes(words.hashes, at, at + size) for at, size in zip(starts, sizes)])
    rows = words.text_of_word()[np.concatenate(starts)]
    order = np.argsort(rows, kind="stable") if len(sizes) > 1 else slice(None)
    return hashes[order], rows[order]


def _item_seeds(items: DataFrame, size: int) -> DataFrame:
    """All runs of `size` words of each item; an item with fewer words is one seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            text, own = words.text_of_word(), np.minimum(words.counts, size)
            for length in range(1, size + 1):
                starts = words.window_starts(length)
                starts = starts[own[text[starts]] == length]
                rows = text[starts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_key").take(pa.array(rows)), pa.array(signed(span_hashes(words.hashes, starts, starts + length))), pa.array(words.counts[rows].astype(np.int64))],
                    names=["item_key", "seed", "item_words"],
                )

    return items.select("item_key", "text").mapInArrow(run, "item_key string, seed long, item_words long")


def _suspects(documents: DataFrame, seed_table: np.ndarray, sizes: Sequence[int]) -> DataFrame:
    """Documents that hold at least one run of words that may be a seed, of any of `sizes`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seeds, rows = _seeds(part, sizes)
            place = seeds >> np.uint64(64 - TABLE_BITS)
            hit = (seed_table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
            seeds, rows = seeds[hit], rows[hit]
            found = np.unique(rows)
            lists = list_array(signed(seeds), np.append(np.searchsorted(rows, found), len(rows)))
            columns = [part.column(name).take(pa.array(found)) for name in ("doc_id", *ROW_KEY, "text")]
            yield pa.RecordBatch.from_arrays([*columns, lists], names=["doc_id", *ROW_KEY, "text", "seeds"])

    return documents.mapInArrow(run, "doc_id long, id long, text_hash long, text string, seeds array<long>")


def _tiled(pairs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, items = split_words(part.column("text"), lower=True), split_words(part.column("item_text"), lower=True)
            tiles = [
                tile(texts.hashes[a:b], items.hashes[c:d], min(size, d - c))
                for a, b, c, d in zip(texts.first[:-1], texts.first[1:], items.first[:-1], items.first[1:])
            ]
            covered = pa.array([sum(length for _, _, length in found) for found in tiles], pa.int64())
            named = [[dict(zip(("document_start", "item_start", "length"), t)) for t in found] for found in tiles]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(part.column(k) for k in ROW_KEY), part.column("item_key"), pa.array(items.counts.astype(np.int64)), covered, pa.array(named, pa.list_(_TILE))],
                names=["doc_id", *ROW_KEY, "item_key", "item_words", "covered_words", "tiles"],
            )

    tile_type = "array<struct<document_start: int, item_start: int, length: int>>"
    return pairs.mapInArrow(run, f"doc_id long, id long, text_hash long, item_key string, item_words long, covered_words long, tiles {tile_type}")


def _leaks(documents: DataFrame, benchmark: DataFrame, share: float, size: int) -> tuple[DataFrame, DataFrame]:
    """Leaked pairs with the row keys of their documents, and the items by item_key."""
    # Repeated items count once; the same item_id may stand for several texts.
    items = (
        benchmark.select("item_id", F.col("text").cast("string").alias("text"))
        .where("text IS NOT NULL")
        .distinct()
        .withColumn("item_key", F.sha2(F.concat_ws("|", F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text"), 256))
    )
    seeds = saved(_item_seeds(items, size))
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS).cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    np.bitwise_or.at(table, slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8))

    shorter = [r[0] for r in seeds.select("item_words").where(F.col("item_words") < size).distinct().collect()]
    suspects = saved(_suspects(keyed(documents), table, [*sorted(shorter), size]).dropDuplicates(ROW_KEY))
    hits = suspects.select(*ROW_KEY, F.explode(F.array_distinct("seeds")).alias("seed"))
    pairs = (
        hits.join(seeds.groupBy("seed", "item_key", "item_words").count(), "seed")
        .groupBy(*ROW_KEY, "item_key", "item_words")
        .agg(F.sum("count").alias("shared"))
        # Every shared seed covers at most `size` words of the item.
        .where(F.col("shared") * size >= share * F.col("item_words"))
        .select(*ROW_KEY, "item_key")
    )
    texts = items.select("item_key", F.col("text").alias("item_text"))
    full = pairs.join(texts, "item_key").join(suspects.drop("seeds"), ROW_KEY)
    return _tiled(full, size).where(F.col("covered_words") >= share * F.col("item_words")), items


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, share: float = COVERED_SHARE, size: int = SEED_WORDS) -> DataFrame:
    """One row per document and benchmark item of which the document holds at least `share`.

    Returns doc_id, item_id, item_words, covered_words and the tiles (word positions from
    0). A-Z count as a-z. Items of fewer than `size` words are found only as a whole; null
    and blank texts on either side match nothing. Repeated rows give one result row, and
    columns other than doc_id, item_id and text are not used.
    """
    leaks, items = _leaks(documents, benchmark, share, size)
    return leaks.join(items.select("item_key", "item_id"), "item_key").select("doc_id", "item_id", "item_words", "covered_words", "tiles")


def without_leaks(documents: DataFrame, benchmark: DataFrame, share: float = COVERED_SHARE, size: int = SEED_WORDS) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    leaks, _ = _leaks(documents, benchmark, share, size)
    gone = saved(leaks.select(*(F.col(k).alias(f"gone_{k}") for k in ROW_KEY)).distinct())
    same = [key == gone[f"gone_{name}"] for name, key in zip(ROW_KEY, row_key())]
    return documents.join(gone, same[0] & same[1], "left_anti")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of the folder."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

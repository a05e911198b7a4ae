"""Document fingerprints that tell how much of a text two versions share.

A text is cut into short passages at places its own words choose, so an edit changes only
the passages it touches. The fingerprint is an invertible Bloom lookup table of the
passage hashes: each passage is added to a few cells. Subtracting two tables cancels what
the versions share; peeling cells with a single passage left recovers the hashes that
differ. If the difference is too large for the table, a table of twice the size is tried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.rows import saved
from hashvault.llm.words import BYTE_CODES, mix, slices, span_hashes, text_bytes

CELLS = 24
PLACES = 3
PASSAGE_BYTES = 24
LONGEST_PASSAGE = 64

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def passages(column: pa.Array, mean: int = PASSAGE_BYTES, longest: int = LONGEST_PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Passage hashes of some texts, and which text each belongs to. A passage ends where
    the last four bytes say so (after `mean` bytes on average), after `longest` bytes or
    with the text. The n-th repeat of a passage in its text gets a hash of its own, so that
    repeats count too."""
    data, bounds = text_bytes(column)
    ends_here = np.zeros(len(data), dtype=bool)
    if len(data) > 3:
        wide = data.astype(np.uint32)
        rolling = sum(wide[i : len(data) - 3 + i] * factor for i, factor in enumerate(_FACTORS))
        ends_here[3:] = rolling < np.uint32(2**32 // mean)
    # What ends a text's first passage must not depend on the text before it.
    heads = bounds[:-1][np.diff(bounds) > 0]
    for i in range(3):
        ends_here[np.minimum(heads + i, len(data) - 1)] = False
    ends_here[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(ends_here) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    pieces = (ends - starts + longest - 1) // longest
    starts = np.repeat(starts, pieces) + longest * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.minimum(starts + longest, np.repeat(ends, pieces))

    text = np.searchsorted(bounds, starts, side="right") - 1
    hashes = span_hashes(BYTE_CODES[data], starts, ends)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    heads = np.flatnonzero(new)
    repeat = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return mix(hashes[order] + repeat.astype(np.uint64)), text[order]


class Tables:
    """One lookup table of `cells` cells a text, all held in flat arrays."""

    def __init__(self, texts: int, cells: int):
        self.cells = -(-cells // PLACES) * PLACES
        self.texts = texts
        self.count = np.zeros(texts * self.cells, dtype=np.int64)
        self.keys = np.zeros(texts * self.cells, dtype=np.uint64)
        self.checks = np.zeros(texts * self.cells, dtype=np.uint64)

    def _slots(self, keys: np.ndarray, text: np.ndarray, place: int) -> np.ndarray:
        """The cell of each key in one of the PLACES parts of its text's table."""
        part = self.cells // PLACES
        spread = (keys >> np.uint64(21 * place)) & np.uint64(0x1FFFFF)
        return text * self.cells + place * part + (spread % np.uint64(part)).astype(np.int64)

    def add(self, keys: np.ndarray, text: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Adds keys to the tables of their texts, or with sign -1 removes them."""
        check = mix(keys)
        for place in range(PLACES):
            at = self._slots(keys, text, place)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, check)

    def minus(self, other: Tables) -> Tables:
        """What is left of two sets of tables when equal passages cancel."""
        left = Tables(self.texts, self.cells)
        left.count, left.keys, left.checks = self.count - other.count, self.keys ^ other.keys, self.checks ^ other.checks
        return left

    def rows(self, begin: int, end: int) -> Tables:
        """The tables of some consecutive texts."""
        own = Tables(0, self.cells)
        own.texts, part = end - begin, slice(begin * self.cells, end * self.cells)
        own.count, own.keys, own.checks = self.count[part], self.keys[part], self.checks[part]
        return own

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Takes out keys from cells that hold one. Returns how many each text gave, and how
        many are left in its table by estimate: 0 only if it came out empty."""
        found = np.zeros(self.texts, dtype=np.int64)
        taker = np.zeros(len(self.count), dtype=np.int64)
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at):
            at = at[mix(self.keys[at]) == self.checks[at]]
            keys, text = self.keys[at], at // self.cells
            # A key may stand alone in several cells: it is taken from the first of them.
            cell = at
            for place in reversed(range(PLACES)):
                slot = self._slots(keys, text, place)
                cell = np.where((self.keys[slot] == keys) & (np.abs(self.count[slot]) == 1), slot, cell)
            taker[cell] = np.arange(len(cell))
            once = taker[cell] == np.arange(len(cell))
            keys, text, sign = keys[once], text[once], self.count[at[once]]
            found += np.bincount(text, minlength=self.texts)
            self.add(keys, text, -sign)
            at = np.concatenate([self._slots(keys, text, place) for place in range(PLACES)])
            at = at[np.abs(self.count[at]) == 1]
        full = ((self.count != 0) | (self.keys != 0)).reshape(self.texts, self.cells).any(axis=1)
        # The counts of cells vary with the number of keys in them.
        spread = self.count.reshape(self.texts, self.cells).var(axis=1) * self.cells / PLACES
        return found, np.where(full, np.maximum(spread, 1), 0).astype(np.int64)

    def text_form(self) -> list[str]:
        """The tables as hexadecimal text: per cell a 16-bit count, the keys, a 16-bit check."""
        cells = np.zeros((self.texts, self.cells), dtype=[("n", "<u2"), ("keys", "<u8"), ("check", "<u2")])
        for name, values in (("n", self.count), ("keys", self.keys), ("check", self.checks)):
            cells[name] = values.reshape(self.texts, self.cells).astype(cells.dtype[name])
        return [row.tobytes().hex() for row in cells]


Passages = tuple[np.ndarray, np.ndarray]


def likeness(difference: Tables, a: Passages, b: Passages) -> np.ndarray:
    """Share of passages that version a and version b of each text have in common (0 to 1),
    from the number of differing passages that peeling recovers. `difference` holds the
    subtracted fingerprints; texts for which it is too small get tables of their own, large
    enough for what seems to be left, until all are peeled. Empty texts are alike."""
    texts = difference.texts
    sizes = np.bincount(a[1], minlength=texts) + np.bincount(b[1], minlength=texts)
    differing, left = difference.peel()
    most = np.maximum(2 * difference.cells, 3 * sizes // 2)
    wanted = np.where(left > 0, np.clip(2 * (left + differing), 2 * difference.cells, most), 0)
    while wanted.any():
        # Tables of about the same size are worked on together.
        cells = 1 << int(np.ceil(np.log2(wanted[wanted > 0].min())))
        now = np.flatnonzero((wanted > 0) & (wanted <= cells))
        place = np.full(texts, -1)
        place[now] = np.arange(len(now))
        tables = Tables(len(now), cells)
        for (keys, text), sign in ((a, 1), (b, -1)):
            own = place[text] >= 0
            tables.add(keys[own], place[text[own]], sign)
        differing[now], left = tables.peel()
        wanted[now] = np.where(left > 0, 2 * cells, 0)
    return 1 - differing / np.maximum(sizes, 1)


def _in_order(documents: DataFrame) -> DataFrame:
    """Every document once in its range of doc_id, and the first of each range once more at
    the end of the range before it (the very first after the last), as (range, extra, ...)."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    number = F.lit(0)
    if cuts:
        edges = F.array(*(F.lit(c) for c in cuts))
        # Null ids come first.
        number = F.coalesce(F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))), F.lit(0))
        number = F.when(F.col("doc_id").isNull(), 0).otherwise(number)
    rows = rows.withColumn("range", number)
    # One small row a range.
    order = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    heads = sorted(rows.groupBy("range").agg(F.min(order).alias("head")).collect(), key=lambda r: r["range"])
    if not heads:
        return rows.select("range", F.lit(False).alias("extra"), "doc_id", "text")
    before = {head["range"]: heads[i - 1]["range"] for i, head in enumerate(heads)}
    table = documents.sparkSession.createDataFrame(
        [(before[h["range"]], h["head"]["doc_id"], h["head"]["text_hash"]) for h in heads], "range int, head_id long, head_hash long"
    )
    again = (
        rows.drop("range")
        .join(F.broadcast(table), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.xxhash64("text") == F.col("head_hash")))
        .dropDuplicates(["range"])
        .select("range", F.lit(True).alias("extra"), "doc_id", "text")
    )
    return rows.select("range", F.lit(False).alias("extra"), "doc_id", "text").union(again)


_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(documents: list[tuple[int | None, str]], cells: int) -> pa.RecordBatch:
    """Rows for all but the last of some consecutive documents."""
    texts = [text for _, text in documents]
    edited = []
    for text, after in zip(texts, texts[1:]):
        part = len(text) // 4
        edited.append(text[: len(text) - part] + after[:part])
    number = len(edited)
    keys, text = passages(pa.array(texts, pa.large_string()))
    changed = passages(pa.array(edited, pa.large_string()))
    tables, changed_tables = Tables(number + 1, cells), Tables(number, cells)
    tables.add(keys, text)
    changed_tables.add(*changed)
    own, following = text < number, text > 0
    this, after = (keys[own], text[own]), (keys[following], text[following] - 1)
    own_tables = tables.rows(0, number)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([doc_id for doc_id, _ in documents[:-1]], pa.int64()),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(own_tables.text_form()),
            pa.array(changed_tables.text_form()),
            pa.array(likeness(own_tables.minus(changed_tables), this, changed)),
            pa.array(likeness(own_tables.minus(tables.rows(1, number + 1)), this, after)),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def fingerprint_edits(documents: DataFrame, cells: int = CELLS) -> DataFrame:
    """Fingerprints of every document of `documents` (doc_id, text) and of an edited version.

    The edit replaces the last quarter of the text's characters by the beginning of the next
    document in order of doc_id (after the last comes the first). Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and how like the document is to its edit and to the
    next document. A null text is empty. Null ids come first, rows of one doc_id follow each
    other by a hash of their text, and a lone document is its own next. Other columns are
    not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_range, held, size = None, [], 0
        for part in slices(batches):
            for number, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("range", "doc_id", "text"))):
                if number != open_range:
                    if len(held) > 1:
                        yield _compared(held, cells)
                    open_range, held, size = number, [], 0
                held.append((doc_id, text))
                size += len(text)
                if size > 1_000_000 and len(held) > 1:
                    yield _compared(held, cells)
                    held, size = held[-1:], len(text)
        if len(held) > 1:
            yield _compared(held, cells)

    ordered = _in_order(documents).repartition("range").sortWithinPartitions("range", "extra", "doc_id", F.xxhash64("text"))
    return ordered.select("range", "doc_id", "text").mapInArrow(run, _SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents in the folder and of their edited versions."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))

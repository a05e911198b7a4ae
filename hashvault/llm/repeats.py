"""Removing long word sequences that occur more than once in a corpus.

A sequence of `window` words is repeated when the same words also start anywhere else,
in another document or later in the same one. Comparing every window of every document
would move the corpus several times over, so the job works on a de Bruijn graph of the
corpus with few nodes:

* A node is a short word k-mer picked by its hash: the least k-mer of some window. Equal
  windows pick equal k-mers, so a repeated window always holds a repeated node.
* An edge runs from one node of a document to its next and stands for all the words
  between the two. The ends of a document count as nodes of their own.
* Where every occurrence of a node goes on with the same edge, the path does not branch.
  Such paths are compacted: all windows inside a compacted path are repeated without a
  further look.
* What is left are windows that reach across a branch. These are verified at their own
  coordinates by counting their full word sequence over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.rows import ROW_KEY, joined_with_counts, keyed, saved
from hashvault.llm.words import Words, mix, signed, slices, span_hashes, split_words

WINDOW_WORDS = 35
NODE_WORDS = 8

_NO_NODES = "CAST(array() AS array<struct<position: int, one_into: boolean, one_out: boolean>>)"
_START, _END = np.uint64(0x5A5A5A5A5A5A5A5A), np.uint64(0x3C3C3C3C3C3C3C3C)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + size] for every i that has so many values."""
    span, out = 1, values
    while 2 * span <= size:
        out = pick(out[:-span], out[span:])
        span *= 2
    return pick(out[: len(values) - size + 1], out[size - span : len(values) - span + 1]) if size > span else out


class Nodes:
    """The picked k-mers of some texts and the windows that picked them."""

    def __init__(self, words: Words, window: int, node: int):
        self.kmers = np.zeros(len(words.hashes), dtype=np.uint64)
        fits = words.window_starts(node)
        self.kmers[fits] = np.maximum(span_hashes(words.hashes, fits, fits + node), np.uint64(1))
        self.windows = words.window_starts(window)
        self.span = window - node + 1
        self.least = np.zeros(0, dtype=np.uint64)
        picked = np.zeros(len(self.kmers), dtype=bool)
        if len(self.windows):
            self.least = _sliding(self.kmers, self.span, np.minimum)[self.windows]
            # A k-mer is picked if it is the least of any window around it.
            chosen = np.zeros(len(self.kmers) + self.span - 1, dtype=np.uint64)
            chosen[self.windows + self.span - 1] = self.least
            picked = (_sliding(chosen, self.span, np.maximum) == self.kmers) & (self.kmers > 0)
        self.positions = np.flatnonzero(picked)

    def pickers(self) -> np.ndarray:
        """For every window, the index of the first node in it that holds its least k-mer."""
        index = np.searchsorted(self.positions, self.windows)
        while len(wrong := np.flatnonzero(self.kmers[self.positions[index]] != self.least)):
            index[wrong] += 1
        return index


def _node_rows(documents: DataFrame, window: int, node: int) -> DataFrame:
    """One row per node of each document: its k-mer, its place and the edges on both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            nodes = Nodes(words, window, node)
            at = nodes.positions
            if not len(at):
                continue
            text = np.searchsorted(words.first, at, side="right") - 1
            begin, end = words.first[text], words.first[text + 1]
            is_first = np.concatenate([[True], text[1:] != text[:-1]])
            is_last = np.concatenate([text[1:] != text[:-1], [True]])
            before = np.where(is_first, begin, np.concatenate([[0], at[:-1]]))
            after = np.where(is_last, end, np.concatenate([at[1:], [0]]) + node)
            into = span_hashes(words.hashes, before, at + node) ^ np.where(is_first, _START, np.uint64(0))
            out = span_hashes(words.hashes, at, after) ^ np.where(is_last, _END, np.uint64(0))
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(nodes.kmers[at])), part.column("id").take(rows), part.column("text_hash").take(rows), pa.array((at - begin).astype(np.int32)), pa.array(signed(into)), pa.array(signed(out))],
                names=["kmer", "id", "text_hash", "position", "into", "out"],
            )

    return documents.select("id", "text_hash", "text").mapInArrow(
        run, "kmer long, id long, text_hash long, position int, into long, out long"
    )


def _repeated_nodes(rows: DataFrame) -> DataFrame:
    """Per document with repeated nodes: their places and which of their sides never branch."""
    sides = rows.groupBy("kmer").agg(
        F.count("*").alias("count"), (F.min("into") == F.max("into")).alias("one_into"), (F.min("out") == F.max("out")).alias("one_out")
    )
    repeated = saved(sides.where("count > 1"))
    place = F.struct("position", "one_into", "one_out")
    nodes = joined_with_counts(rows.select("kmer", "id", "text_hash", "position"), repeated, ["kmer"])
    return nodes.groupBy("id", "text_hash").agg(F.collect_set(place).alias("nodes"))


def _known_windows(words: Words, nodes: Nodes, lists: pa.ListArray, window: int, node: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie inside a compacted path, and of those that hold a
    repeated node but reach across a branch. Equal windows are always told alike, because
    only the paths through the node that a window picks itself count."""
    at = nodes.positions
    if not len(at):
        return at, at
    flat = lists.flatten()
    column = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
    places = words.first[pc.list_parent_indices(lists).to_numpy()] + column("position")
    repeated, one_into, one_out = np.zeros((3, len(words.hashes)), dtype=bool)
    repeated[places], one_into[places], one_out[places] = True, column("one_into"), column("one_out")

    text = np.searchsorted(words.first, at, side="right") - 1
    border = np.concatenate([[True], text[1:] != text[:-1], [True]])
    is_first, is_last = border[:-1], border[1:]
    # How far every occurrence of a node goes on alike, to the right and to the left.
    right = np.where(is_last & one_out[at], words.first[text + 1], at + node)
    stops = np.flatnonzero(is_last | ~one_out[at])
    right = right[stops][np.searchsorted(stops, np.arange(len(at)))]
    left = np.where(is_first & one_into[at], words.first[text], at)
    stops = np.flatnonzero(is_first | ~one_into[at])
    left = left[stops][np.searchsorted(stops, np.arange(len(at)), side="right") - 1]

    picker = nodes.pickers()
    inside = (left[picker] <= nodes.windows) & (nodes.windows + window <= right[picker])
    held = repeated[at][picker]
    return nodes.windows[held & inside], nodes.windows[held & ~inside]


def _branching_windows(joined: DataFrame, window: int, node: int) -> DataFrame:
    """Windows that hold a repeated node but reach across a branch, each with a 128-bit
    hash of its whole word sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            _, starts = _known_windows(words, Nodes(words, window, node), part.column("nodes"), window, node)
            text = np.searchsorted(words.first, starts, side="right") - 1
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(rows),
                    part.column("text_hash").take(rows),
                    pa.array((starts - words.first[text]).astype(np.int32)),
                    pa.array(signed(span_hashes(words.hashes, starts, starts + window))),
                    pa.array(signed(span_hashes(mix(words.hashes), starts, starts + window))),
                ],
                names=["id", "text_hash", "start", "h1", "h2"],
            )

    return joined.mapInArrow(run, "id long, text_hash long, start int, h1 long, h2 long")


def _without_repeats(joined: DataFrame, window: int, node: int, with_text: bool) -> DataFrame:
    """Drops the words of repeated windows: joined has the nodes and the verified starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            known, _ = _known_windows(words, Nodes(words, window, node), part.column("nodes"), window, node)
            lists = part.column("starts")
            verified = words.first[pc.list_parent_indices(lists).to_numpy()] + lists.flatten().to_numpy()
            steps = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for starts in (known, verified):
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + window, -1)
            removed = np.cumsum(steps)[:-1] > 0
            n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
            kept, digests = [], []
            for row, text in enumerate(part.column("text")):
                own = (text.as_py() or "").encode().split()
                if n_removed[row]:
                    gone = removed[words.first[row] : words.first[row + 1]]
                    own = [own[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(own))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            columns = [part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(n_removed.astype(np.int64)), pa.array(digests, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if with_text:
                columns, names = [*columns, pa.array([k.decode() for k in kept], pa.string())], [*names, "kept"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return joined.mapInArrow(run, schema)


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, node: int = NODE_WORDS, with_text: bool = True) -> DataFrame:
    """Every document of `documents` (doc_id, text) without the words of repeated windows.

    Returns doc_id, n_words, n_removed, kept_sha256 and, if wanted, the kept words joined
    by one blank. Words are compared as they are. All copies of a repeated window go, the
    first one too, and windows are judged on the input, not on what is left. Null, empty
    and short texts keep all their words. Repeated rows are copies of one another. Other
    columns are not used. `node` must be shorter than `window`.
    """
    texts = keyed(documents)
    nodes = _repeated_nodes(_node_rows(texts, window, node))
    # Both joins with the texts read the same shuffled copy.
    with_nodes = texts.join(nodes, ROW_KEY, "left").withColumn("nodes", F.coalesce("nodes", F.expr(_NO_NODES)))
    windows = saved(_branching_windows(with_nodes, window, node))
    repeated = saved(windows.groupBy("h1", "h2").count().where("count > 1"))
    starts = joined_with_counts(windows, repeated, ["h1", "h2"]).groupBy(*ROW_KEY).agg(F.collect_set("start").alias("starts"))
    complete = with_nodes.join(starts, ROW_KEY, "left").withColumn("starts", F.coalesce("starts", F.expr("array()").cast("array<int>")))
    return _without_repeats(complete, window, node, with_text)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in the folder, as counts and a digest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False)

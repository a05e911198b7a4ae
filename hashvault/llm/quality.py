"""Document quality by line: which lines are content, and how much of a text they make up.

A linear-chain conditional random field labels the lines of a text as content or boilerplate
from how they look (length, capitals, symbols, digits, word lengths, repetition) and from
their neighbours. It learns from documents judged as a whole. Fixed rules come first: texts
with few words, or made mostly of repeated word sequences, fail whatever their lines are like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.language import chains, forward_backward
from hashvault.llm.words import BYTE_CODES, mix, slices, span_hashes, split_words, text_bytes

LEAST_WORDS, MOST_REPEATED, LEAST_CONTENT = 50, 50, 0.5
# Documents of each judgement to learn from, and the longest text among them.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1500, 50_000

BOILERPLATE, CONTENT = 0, 1

# A feature is the range that a measure of the line falls into, by these limits.
_LIMITS = {
    "words": (3, 6, 12, 25, 50),
    "capitals": (0.05, 0.2, 0.5, 0.9),
    "symbols": (0.001, 0.03, 0.08, 0.2),
    "digits": (0.001, 0.05, 0.2),
    "marks": (0.001, 0.06, 0.15, 0.3),
    "word length": (2.5, 3.5, 5, 7, 10),
    "lone characters": (0.02, 0.1, 0.3),
    "repeated words": (0.01, 0.2, 0.6),
    "repeated line": (0.5,),
    "sentence end": (0.5,),
}
_FIRST = np.cumsum([0, *(len(limits) + 1 for limits in _LIMITS.values())])

_IS = {name: np.zeros(256, dtype=bool) for name in ("symbol", "digit", "capital", "mark", "end", "blank")}
_IS["symbol"][list(b"#*$%&|<>")] = True
_IS["digit"][48:58] = True
_IS["capital"][65:91] = True
_IS["mark"][[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_IS["end"][list(b".!?")] = True
_IS["blank"][[9, 10, 11, 12, 13, 32]] = True


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set from each start to its end."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def _seen_before(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their group, and which of them not for the first time."""
    keys = mix(hashes ^ mix(group.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    later, often = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


@dataclass
class Lines:
    """The lines with words of some texts: the counts of every text, and for each line its
    number of words and its features; text t has the lines first[t]:first[t + 1]."""

    counts: dict[str, np.ndarray]
    words: np.ndarray
    features: np.ndarray
    first: np.ndarray


def read_lines(column: pa.Array) -> Lines:
    words, (_, bounds) = split_words(column), text_bytes(column)
    data, texts, text_of_word = words.data, len(column), words.text_of_word()

    windows = words.window_starts(3)
    hashes = words.hashes
    triples = mix(hashes[windows]) + mix(hashes[windows + 1] + np.uint64(1)) * np.uint64(3) + mix(hashes[windows + 2] + np.uint64(2)) * np.uint64(5)
    repeated = np.zeros(len(hashes) + 2, dtype=bool)
    for place in range(3):
        repeated[windows[_seen_before(text_of_word[windows], triples)[0]] + place] = True
    repeated = repeated[:-2]

    # A line begins at the first word after a line break or of a text.
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, words.starts)
    begins = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(text_of_word, prepend=-1) != 0))
    stops = np.append(begins[1:], len(words.starts))[: len(begins)]
    starts, ends = words.starts[begins], words.ends[stops - 1]
    text, line = text_of_word[begins], line[begins]
    # Lines are compared with their blanks, from break to break.
    left = np.maximum(np.concatenate([[0], breaks + 1])[line], bounds[text])
    right = np.minimum(np.append(breaks, len(data))[line], bounds[text + 1])
    again = _seen_before(text, span_hashes(BYTE_CODES[data], left, right))[1]

    size, count = np.maximum(ends - starts, 1), stops - begins
    lone = (words.ends - words.starts) == 1
    measures = {
        "words": count,
        "capitals": _sums(_IS["capital"][data], starts, ends) / size,
        "symbols": _sums(_IS["symbol"][data], starts, ends) / size,
        "digits": _sums(_IS["digit"][data], starts, ends) / size,
        "marks": _sums(_IS["mark"][data], starts, ends) / size,
        "word length": _sums(~_IS["blank"][data], starts, ends) / np.maximum(count, 1),
        "lone characters": _sums(lone, begins, stops) / np.maximum(count, 1),
        "repeated words": _sums(repeated, begins, stops) / np.maximum(count, 1),
        "repeated line": again,
        "sentence end": _IS["end"][data[ends - 1]],
    }
    features = np.stack([np.searchsorted(_LIMITS[name], value, side="right") for name, value in measures.items()], axis=1)
    characters = ~_IS["blank"][data] & (data & 0xC0 != 0x80)
    return Lines(
        {
            "n_words": words.counts,
            "word_chars": _sums(characters, bounds[:-1], bounds[1:]),
            "n_symbols": _sums(_IS["symbol"][data], bounds[:-1], bounds[1:]),
            "n_dup_lines": np.bincount(text[again], minlength=texts),
            "n_repeat_words": np.bincount(text_of_word[repeated], minlength=texts),
        },
        count,
        features + _FIRST[:-1],
        np.searchsorted(text, np.arange(texts + 1)),
    )


@dataclass
class Model:
    """Scores of every feature and of every pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, lines: Lines) -> np.ndarray:
        """The most likely labels (Viterbi). All texts advance together, a line at a time."""
        scores = self.weights[lines.features].sum(axis=1)
        starts, going = chains(lines.first)
        back = np.zeros(scores.shape, dtype=np.int64)
        for step, active in enumerate(going[1:], 1):
            at = starts[:active] + step
            ways = scores[at - 1][:, :, None] + self.moves
            back[at] = ways.argmax(axis=1)
            scores[at] += ways.max(axis=1)
        labels = scores.argmax(axis=1)
        for step in range(len(going) - 1, 0, -1):
            at = starts[: going[step]] + step
            labels[at - 1] = back[at, labels[at]]
        return labels


def _fitted(lines: Lines, goal: np.ndarray, steps: int = 60) -> Model:
    """Weights that make the goal labels likely, by gradient steps over all lines at once."""
    model = Model(np.zeros((_FIRST[-1], 2)), np.zeros((2, 2)))
    share = np.bincount(goal, minlength=2) / max(len(goal), 1)
    inner = np.setdiff1d(np.arange(1, len(goal)), lines.first)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (goal[inner - 1], goal[inner]), 1)
    seen = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
    for _ in range(steps if share.all() else 0):
        likely, moves = forward_backward(model.weights[lines.features].sum(axis=1), model.moves, lines.first)
        likely[np.arange(len(goal)), goal] -= 1
        change = np.stack([np.bincount(lines.features.ravel(), np.repeat(likely[:, k], lines.features.shape[1]), _FIRST[-1]) for k in (0, 1)], axis=1)
        for value, step, total in zip((model.weights, model.moves), (change + model.weights, moves - pairs + model.moves), seen):
            total += step**2
            value -= 0.3 * step / np.sqrt(total)
    if not share.all():
        # One kind of line only, or none: everything is that.
        model.weights[:, BOILERPLATE if share[BOILERPLATE] else CONTENT] = 1
    return model


def train(texts: list[str], good: list[bool], rounds: int = 3) -> Model:
    """Learns from texts judged as a whole. First all lines count as the text does; then
    lines of bad texts that look like those of good ones count as content, and again."""
    lines = read_lines(pa.array(texts, pa.large_string()))
    judged = np.repeat(np.array(good, dtype=np.int64), np.diff(lines.first))
    model = _fitted(lines, judged)
    for _ in range(rounds - 1):
        model = _fitted(lines, judged | model.label(lines))
    return model


def learn_quality(
    documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, longest: int = SAMPLE_CHARACTERS
) -> Model:
    """Trains on about `sample` good and as many bad documents, picked by a hash among those
    of up to `longest` characters. `documents` have doc_id and text, `labels` doc_id and
    quality (1 good, 0 bad); rows with nulls are left out. Without labels all lines count as
    content."""
    judged = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("judged_id"), "quality")
    counts = {r["quality"]: r["count"] for r in judged.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for quality, count in counts.items():
        share = F.when(F.col("quality") == quality, min(1.0, sample / count)).otherwise(share)
    picked = judged.where(F.pmod(F.xxhash64("judged_id"), F.lit(1 << 20)) / float(1 << 20) < share)
    fits = documents.where(F.col("text").isNotNull() & (F.length("text") <= longest))
    rows = fits.join(F.broadcast(picked), F.col("doc_id") == F.col("judged_id")).select("judged_id", "quality", "text")
    found = rows.orderBy("judged_id", "text").toPandas()
    return train(found["text"].tolist(), (found["quality"] == 1).tolist())


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(documents: DataFrame, model: Model) -> DataFrame:
    """Counts and verdict for every document of `documents` (doc_id, text).

    n_words; word_chars, the characters in words; n_symbols, those of `#*$%&|<>`; n_dup_lines,
    lines equal to an earlier one; n_repeat_words, words in a sequence of three that occurs
    more than once; base_failed, true with fewer than 50 words or more than half of them
    repeated; content_share, the share of words in content lines; kept, true if the base rules
    hold and at least half of the words are content.

    Null and empty texts have no words and fail. Long texts are read whole. Repeated rows are
    judged alike; other columns are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = read_lines(part.column("text"))
            text = np.repeat(np.arange(part.num_rows), np.diff(lines.first))
            content = np.bincount(text, lines.words * (model.label(lines) == CONTENT), part.num_rows)
            words = lines.counts["n_words"]
            share = content / np.maximum(words, 1)
            failed = (words < LEAST_WORDS) | (100 * lines.counts["n_repeat_words"] > MOST_REPEATED * words)
            counts = [pa.array(lines.counts[name].astype(np.int64)) for name in _COUNTS]
            verdict = [pa.array(failed), pa.array(share), pa.array(~failed & (share >= LEAST_CONTENT))]
            names = ["doc_id", *_COUNTS, "base_failed", "content_share", "kept"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *verdict], names=names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return rows.mapInArrow(run, f"doc_id long, {counts}, base_failed boolean, content_share double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document in the folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_quality(documents, learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet")))

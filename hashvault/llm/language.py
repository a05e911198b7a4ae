"""Language identification by word, for texts that may switch between languages.

A linear-chain conditional random field labels every word. A word speaks for a language
through its first and last letters, its letter n-grams and the word itself (a lexicon of
hashed features); learned transitions say how likely the language changes from one word to
the next. Forward-backward gives each word's probabilities; a document's language is the
one with the largest share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.words import BYTE_CODES, Words, mix, slices, span_hashes, split_words

FEATURE_BITS = 16
PASSAGE = 1000
SAMPLE_DOCUMENTS = 300
SAMPLE_WORDS = 400_000
# Texts in known languages, mixed or not, reach 0.75 and more; random letters 0.6 to 0.9.
LEAST_SURENESS = 0.7
UNKNOWN = "und"

_LETTER = r"\p{L}"


def features(words: Words) -> list[np.ndarray]:
    """Hashed features of every word: the word, its first and last two and three bytes, and
    its four-byte runs summed up by up to four of them spread over the word."""
    codes = BYTE_CODES[words.data]
    starts, ends = words.starts, words.ends
    spans = [(starts, ends)]
    for size in (2, 3):
        spans += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    room = np.maximum(ends - starts - 4, 0)
    for part in range(4):
        begin = starts + room * part // 3
        spans.append((begin, np.minimum(begin + 4, ends)))
    kinds = [0, 1, 2, 3, 4, 5, 5, 5, 5]
    return [
        (mix(span_hashes(codes, a, b) + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        for kind, (a, b) in zip(kinds, spans)
    ]


@dataclass
class Model:
    """Languages, the weight of each feature for each language, and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, found: list[np.ndarray]) -> np.ndarray:
        return sum(self.weights[f] for f in found)


def chains(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in order of falling length, and step by step how many are still going."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    return first[:-1][order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")


def forward_backward(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label for every word, and the sum over neighbouring words of the
    probability of every label pair. All texts advance together, a word at a time."""
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(moves)
    starts, going = chains(first)
    ahead, pairs = np.empty_like(likely), np.zeros_like(move)
    for step, active in enumerate(going):
        at = starts[:active] + step
        now = likely[at] if step == 0 else likely[at] * (ahead[at - 1] @ move)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    found = ahead.copy()
    behind = np.ones((len(starts), len(move)), likely.dtype)
    for step in range(len(going) - 1, 0, -1):
        at = starts[: going[step]] + step
        after = likely[at] * behind[: len(at)]
        joint = ahead[at - 1][:, :, None] * move * after[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint.sum(axis=0)
        found[at - 1] = joint.sum(axis=2)
        back = after @ move.T
        behind[: len(at)] = back / back.sum(axis=1, keepdims=True)
    return found, pairs


def train(texts: list[str], labels: list[str], rounds: int = 6, seed: int = 7) -> Model:
    """Learns from texts of one language each. Runs of words from different texts are strung
    together, so that the transitions see words before and after a switch."""
    languages = sorted(set(labels))
    words = split_words(pa.array(texts, pa.large_string()))
    found = np.stack(features(words), axis=1)
    truth = np.repeat([languages.index(x) for x in labels], words.counts)
    rng = np.random.default_rng(seed)
    model = Model(languages, np.zeros((1 << FEATURE_BITS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    seen_weights, seen_moves = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    runs = [np.arange(a, min(a + 20, b)) for begin, b in zip(words.first[:-1], words.first[1:]) for a in range(begin, b, 20)]
    for _ in range(rounds):
        order = rng.permutation(len(runs))
        for group in np.array_split(order, max(1, len(order) // 400)):
            if not len(group):
                continue
            # Three runs make one text.
            at = np.concatenate([runs[i] for i in group])
            first = np.concatenate([[0], np.cumsum([len(runs[i]) for i in group])])
            first = np.unique(np.append(first[::3], first[-1]))
            own, goal = found[at], truth[at]
            likely, pairs = forward_backward(model.emissions(list(own.T)), model.moves, first)
            likely[np.arange(len(at)), goal] -= 1
            step = np.zeros_like(model.weights)
            for column in own.T:
                np.add.at(step, column, likely)
            inner = np.setdiff1d(np.arange(1, len(at)), first)
            np.subtract.at(pairs, (goal[inner - 1], goal[inner]), 1)
            for value, seen, change in ((model.weights, seen_weights, step), (model.moves, seen_moves, pairs)):
                seen += change**2
                value -= 0.3 * change / np.sqrt(seen)
    return model


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> Model:
    """Trains on a bounded sample of `labelled` (doc_id, text, lang). Every language has the
    same share of about `words` words in all, which up to `documents` of its texts, picked by
    a hash, divide evenly: of a longer text only the beginning is read. Rows without text or
    label are left out."""
    known = F.col("text").isNotNull() & F.col("lang").isNotNull()
    rows = labelled.where(known).select(F.col("lang").cast("string").alias("lang"), F.xxhash64("doc_id", "text").alias("order"), "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    own = max(6 * words // len(counts), PASSAGE)
    # With very many languages fewer texts are read rather than snippets.
    picked = {lang: min(n, documents, own // PASSAGE) for lang, n in counts.items()}
    table = [(lang, picked[lang], own // picked[lang], (2.0 * picked[lang] + 20) / n) for lang, n in counts.items()]
    limits = labelled.sparkSession.createDataFrame(table, "lang string, picked int, longest int, share double")
    # Pick by hash before any text moves: each task keeps its own first rows only.
    near = rows.join(F.broadcast(limits), "lang").where((F.pmod("order", F.lit(1 << 20)) / float(1 << 20)) < F.col("share"))
    sample = near.select("lang", "order", "picked", F.col("text").substr(F.lit(1), F.col("longest")).alias("text")).orderBy("lang", "order").toPandas()
    sample = sample[sample.groupby("lang").cumcount() < sample["picked"]].sort_values("order")
    return train(sample["text"].tolist(), sample["lang"].tolist())


_SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))


def _labelled(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
    """Language, score, sureness (the mean of each word's highest probability) and spans of
    every text."""
    names, words = np.array(model.languages, dtype=object), split_words(column)
    known = pc.fill_null(pc.match_substring_regex(column, _LETTER), False).to_numpy(zero_copy_only=False) & (len(names) > 0)
    languages, scores = np.full(len(known), UNKNOWN, dtype=object), np.zeros(len(known))
    sureness = np.zeros(len(known))
    spans: list[list[dict]] = [[] for _ in known]
    if known.any():
        likely, _ = forward_backward(model.emissions(features(words)), model.moves, words.first)
        sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(likely, axis=0, dtype=np.float64)])
        means = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
        best = means.argmax(axis=1)
        languages[known] = names[best[known]]
        scores[known] = np.clip(means[np.arange(len(best)), best], 0, 1)[known]
        label, text = likely.argmax(axis=1), words.text_of_word()
        sums = np.bincount(text, likely.max(axis=1), minlength=len(known))
        sureness[known] = (sums / np.maximum(words.counts, 1))[known]
        cuts = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (text[1:] != text[:-1])]))
        for begin, size in zip(cuts.tolist(), np.diff(np.append(cuts, len(label))).tolist()):
            if known[text[begin]]:
                spans[text[begin]].append({"first_word": begin - int(words.first[text[begin]]), "words": size, "lang": names[label[begin]]})
    return languages, scores, sureness, spans


def label_languages(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and spans of every document of `documents` (doc_id, text).

    score is the predicted language's mean probability over the words; spans are the runs
    of words with one most likely language. Texts that are null or have no letter get
    `und`, score 0 and no spans, as does every text if the model knows no language.
    Repeated rows are labelled alike. Other columns are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            languages, scores, _, spans = _labelled(part.column("text"), model)
            columns = [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = "array<struct<first_word: bigint, words: bigint, lang: string>>"
    return rows.mapInArrow(run, f"doc_id long, lang_pred string, score double, spans {spans}")


def in_known_languages(documents: DataFrame, model: Model, least: float = LEAST_SURENESS) -> DataFrame:
    """The documents, with all their columns, whose words are recognised with a mean
    probability of at least `least`, each in its most likely language: a text may switch
    between languages. Texts that are null or have no letter go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            languages, _, sureness, _ = _labelled(part.column("text"), model)
            yield part.filter(pa.array((languages != UNKNOWN) & (sureness >= least)))

    return documents.mapInArrow(run, documents.schema)


def _held_out():
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in the folder. A quarter of the documents, picked by a
    checksum of their id, is held out from training, to measure the accuracy on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = label_languages(documents, learn_languages(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))

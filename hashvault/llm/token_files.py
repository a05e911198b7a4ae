"""Tokenising a corpus into compact files of token ids, and reading them back.

The files form a Parquet folder of self-contained sections in a chosen order. A section
lists its documents and their lengths and holds their ids, coded by
:mod:`hashvault.llm.id_coder` in independent, checksummed blocks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashvault.llm.id_coder import decode, encode
from hashvault.llm.words import slices
from hashvault.session import new_run_dir

END_ID = 1
SECTION_IDS = 4_000_000
KNOWN_WORDS = 1_000_000

_EDGE_MARKS = re.compile(r"^(\w+)([,.;:!?]+)$")


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that drops white space and never joins
    words: each distinct word is tokenised once and remembered."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.ends = ends
        self.words: dict[bytes, int] = {}
        self.pool: list[np.ndarray] = []

    def _plain(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words made of letters only: tokenised in one go, cut at word ends."""
        found: list[np.ndarray] = []
        for i in range(0, len(words), 5000):
            some = words[i : i + 5000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.int32)
            cut = np.split(ids, np.flatnonzero(self.ends[ids])[:-1] + 1)
            # A few letters fall apart when they are lower-cased, which ends a word early.
            found += cut if len(cut) == len(some) else self._each(some)
        return found

    def _each(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, missing: list[bytes]) -> None:
        parts: dict[str, np.ndarray | None] = {}
        plans: list[list[str]] = []
        for raw in missing:
            word = raw.decode()
            if raw.isascii() and b"<|" not in raw:
                word = word.lower()
            edge = _EDGE_MARKS.match(word)
            plans.append([edge[1], edge[2]] if edge and edge[1].isalpha() else [word])
            parts.update(dict.fromkeys(plans[-1]))
        plain = [p for p in parts if p.isalpha()]
        parts.update(zip(plain, self._plain(plain)))
        other = [p for p, ids in parts.items() if ids is None]
        parts.update(zip(other, self._each(other)))
        for raw, plan in zip(missing, plans):
            self.words[raw] = len(self.pool)
            self.pool.append(parts[plan[0]] if len(plan) == 1 else np.concatenate([parts[p] for p in plan]))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with end_id appended, and the number of ids of each."""
        if len(self.pool) > KNOWN_WORDS:
            self.words, self.pool = {}, []
        split = [(text or "").encode().split() for text in texts]
        flat = [word for words in split for word in words]
        self._learn([word for word in dict.fromkeys(flat) if word not in self.words])
        known = self.words
        index = np.fromiter((known[word] for word in flat), np.int64, len(flat))
        used, index = np.unique(index, return_inverse=True)
        pool = [self.pool[i] for i in used.tolist()] + [np.array([end_id], np.int32)]
        lengths = np.array([len(ids) for ids in pool])
        # The end id follows the last word of each text.
        counts = np.array([len(words) for words in split])
        index = np.insert(index, np.cumsum(counts), len(pool) - 1)
        begins, sizes = (np.cumsum(lengths) - lengths)[index], lengths[index]
        stops = np.cumsum(sizes)
        ids = np.concatenate(pool)[np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes - begins, sizes)]
        return ids, np.diff(np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(counts + 1)])])


_SECTION = "part int, section int, doc_ids array<long>, sizes array<long>, ids binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, order: Sequence[str] = ("doc_id",)) -> None:
    """Writes the token ids of every document of `documents` (doc_id, text) in ascending order
    of the columns `order` to the new folder `path`, `end_id` after each. A null text is
    empty; nulls come first; rows with equal values follow each other by a hash of their
    text. Other columns are not used. `tokenizer` is the file of a tokenizer that drops white
    space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, section = WordTokenizer(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array([part], pa.int32()), pa.array([section], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64()))]
            columns += [pa.array([np.concatenate(sizes)], pa.list_(pa.int64())), pa.array([encode(np.concatenate(ids), len(words.ends))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "section", "doc_ids", "sizes", "ids"])

        for rows in slices(batches):
            own, counts = words.encode(rows.column("text").to_pylist(), end_id)
            doc_ids += rows.column("doc_id").to_pylist()
            ids.append(own)
            sizes.append(counts)
            if sum(map(len, ids)) >= SECTION_IDS:
                yield flush()
                section, doc_ids, sizes, ids = section + 1, [], [], []
        if doc_ids:
            yield flush()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(c for c in order if c not in ("doc_id", "text")))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order, F.xxhash64("text")).select("doc_id", "text")
    ordered.mapInArrow(run, _SECTION).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 and, if wanted, the ids. A damaged block raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode(batch.column("ids")[row].as_py())
                doc_ids, sizes = batch.column("doc_ids")[row].values, batch.column("sizes")[row].values.to_numpy()
                ends = np.cumsum(sizes)
                own = [ids[end - size : end] for end, size in zip(ends, sizes)]
                first = batch.column("first")[row].as_py()
                columns = [doc_ids, pa.array(first + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    sections = spark.read.schema(_SECTION).parquet(path)
    held = sections.select("part", "section", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # Sections are counted within their part first, then the few parts among each other.
    in_part, parts = Window.partitionBy("part").orderBy("section"), Window.orderBy("part")
    totals = held.groupBy("part").agg(F.sum("n").alias("all")).select("part", (F.sum("all").over(parts) - F.col("all")).alias("before"))
    starts = held.withColumn("within", F.sum("n").over(in_part) - F.col("n")).join(totals, "part")
    firsts = starts.select("part", "section", (F.col("before") + F.col("within")).alias("first"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return sections.join(firsts, ["part", "section"]).select("doc_ids", "sizes", "ids", "first").mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents of the folder as token files and describes what they hold."""
    path = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path, with_ids=False)

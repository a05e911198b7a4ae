"""From raw documents to files of token ids, in five stages.

Each stage takes the documents that the one before has kept and returns what goes on; the
last one writes the training files and describes them. Between stages the documents are
stored as Parquet, so a stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hashvault.llm.decontaminate import without_leaks
from hashvault.llm.jaccard import one_of_each_group
from hashvault.llm.language import in_known_languages, learn_languages
from hashvault.llm.mixing import MIX_ORDER, mixed_documents
from hashvault.llm.token_files import read_token_files, write_token_files
from hashvault.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language."""
    return in_known_languages(docs, learn_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share of words."""
    return mixed_documents(docs, with_order=True)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents in the order of the mix and describes the files'
    content."""
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=MIX_ORDER)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_by_source),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""All stages of the corpus pipeline, one after another."""

import corpus_pipeline
from hashvault.llm.decontaminate import benchmark_leaks


def test_stages_follow_one_another(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = sorted(corpus_pipeline.run(spark, small_dir).collect(), key=lambda r: r["start"])
    # The files hold whole documents end to end, none more than twice.
    ends = [r["start"] + r["n_tokens"] for r in found]
    assert [r["start"] for r in found] == [0, *ends[:-1]]
    ids = [r["doc_id"] for r in found]
    assert ids and max(map(ids.count, ids)) <= 2
    assert set(ids) <= {r["doc_id"] for r in documents.select("doc_id").collect()}
    leaked = benchmark_leaks(documents, spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    assert not set(ids) & {r["doc_id"] for r in leaked.select("doc_id").collect()}


def test_no_documents(spark, small_dir, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one job: it takes DataFrames, keeps its working data in Spark's
shuffles and hands Python tasks one bounded slice of rows at a time.
"""

"""Checking the files of a landing folder against a declared schema, in parallel.

Spark lists the files and its tasks read their footers, so a folder of many files is checked
in the time of a small job. Only this needs Python in the tasks: Spark's reader merges the
schemas of a folder and doesn't tell in which file a column is missing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

FILES_PER_TASK = 50

_FILE = "path string, modificationTime timestamp, length long"


def files_of(spark: SparkSession, folder: str) -> DataFrame:
    """path, modificationTime and length of every file under the folder; contents aren't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "modificationTime", "length")


def plain_path(uri: str | Column) -> Column:
    """The path of a file from the URI that Spark gives with its rows, as :func:`files_of`
    has it."""
    # A plus sign isn't encoded in a URI, but would be decoded to a blank.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StringType) and isinstance(found, T.StringType):
        return True
    return declared == found


def misfits(declared: T.StructType, found: T.StructType, barred: Sequence[str] | None = None, besides: Sequence[str] = ()) -> list[tuple[str, str]]:
    """(column, problem) for every column that doesn't fit the declaration. Undeclared columns
    are problems unless they are among ``besides``; with ``barred`` only those named are."""
    types = {field.name: field.dataType for field in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append((field.name, f"missing column {field.name}"))
        elif not same_type(field.dataType, types[field.name]):
            kind = f"{types[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            problems.append((field.name, f"{field.name} is {kind}"))
    extra = [name for name in types if name not in declared.fieldNames() and name not in besides]
    for name in extra if barred is None else [name for name in extra if name.upper() in barred]:
        problems.append((name, f"undeclared column {name}"))
    return problems


def _footer(path: str) -> pyarrow.parquet.FileMetaData:
    scheme, _, rest = path.partition(":")
    if scheme == "file" or not rest:
        return pyarrow.parquet.read_metadata("/" + (rest or path).lstrip("/"))
    host, _, name = rest.lstrip("/").partition("/")
    system, root = pyarrow.fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    with system.open_input_file(f"{root.rstrip('/')}/{name}") as file:
        return pyarrow.parquet.read_metadata(file)


def check_files(files: DataFrame, declared: T.StructType, barred: Sequence[str] | None = None, besides: Sequence[str] = ()) -> DataFrame:
    """path, FILE_ROWS, PROBLEM_COLUMN and PROBLEM of every file of ``files`` (path); both are
    NULL if it fits, else they name the first column at fault. A file that isn't Parquet has a
    problem but no column and no rows. See :func:`misfits` for ``barred`` and ``besides``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                try:
                    footer = _footer(path)
                except pa.ArrowInvalid as error:
                    rows.append((path, None, None, f"not a Parquet file: {error}"[:500]))
                    continue
                found = from_arrow_schema(footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True)
                column, problem = (misfits(declared, found, barred, besides) or [(None, None)])[0]
                rows.append((path, footer.num_rows, column, problem))
            columns = zip(*rows) if rows else ((),) * 4
            types = (pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "FILE_ROWS", "PROBLEM_COLUMN", "PROBLEM"])

    # Footers are small but far apart: tasks are dealt by number of files, not by size.
    tasks = min(-(-files.count() // FILES_PER_TASK), 1000) or 1
    return files.select("path").repartition(tasks).mapInArrow(run, "path string, FILE_ROWS long, PROBLEM_COLUMN string, PROBLEM string")


def unchecked(files: DataFrame, record: str) -> DataFrame:
    """The files that the record of checked files lacks, or that have changed since."""
    known = files.sparkSession.read.schema(_FILE).parquet(record) if _exists(files.sparkSession, record) else None
    return files if known is None else files.join(known, ["path", "modificationTime", "length"], "left_anti")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def record_checked(files: DataFrame, record: str) -> None:
    files.select("path", "modificationTime", "length").coalesce(1).write.mode("append").parquet(record)

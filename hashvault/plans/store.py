"""The vault folder: one Parquet table per vault entity.

Writes go through Spark's file commit protocol, so a failed job leaves no partial
table behind; the overwrite of a table is, however, not atomic for readers, and an
append is only safe with one writer per table. Hash keys hold about one value per
row, so tables are not partitioned by them.

With ``buckets`` set, each table is stored bucketed (and sorted) on its unique key
and registered in a catalog database kept inside the vault folder. Incremental
refresh anti-joins every batch against the stored keys; on a bucketed table Spark
reads the stored side bucket by bucket and shuffles only the batch, so a pass
costs a scan of the stored keys instead of a shuffle of them.

How a table is bucketed is stored beside it, and every session goes by that: a store
opened with another bucket setting, or none, still reads and appends each table as it was
written. ``buckets`` is the least number for new tables; larger ones get more, so that a
bucket stays within ``BUCKET_BYTES``. Replacing a table lays it out anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Independent table builds run as concurrent Spark jobs from this many threads.
DEFAULT_THREADS = 8

# The size a bucket of a new table should not exceed.
BUCKET_BYTES = 256 * 1024 * 1024


# Half of a vault row are hex digests, which this codec halves and Spark's default one doesn't.
COMPRESSION = "zstd"

# Layout of a table whose replacement hasn't finished.
UNKNOWN = -1


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class VaultStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._layouts: dict[str, int] = {}
        self._digests: dict[str, int] = {}
        self.database = "hashvault_" + hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:16]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def _layout_path(self, name: str) -> str:
        return f"{self.root}/_layout/{name}"

    def _known_buckets(self, name: str) -> int:
        try:
            return self.stored_buckets(name)
        except RuntimeError:
            return UNKNOWN

    def stored_buckets(self, name: str) -> int:
        """How many buckets the stored table has; 0 for a plain one or none."""
        if name not in self._layouts:
            try:
                row = self.spark.read.parquet(self._layout_path(name)).first()
            except AnalysisException:
                return 0
            self._layouts[name] = row["buckets"]
        if self._layouts[name] == UNKNOWN:
            raise RuntimeError(f"{self.path(name)} was left half written: write the table again")
        return self._layouts[name]

    def _set_layout(self, name: str, buckets: int) -> None:
        if buckets != self._layouts.get(name, 0):
            layout = self.spark.range(1).selectExpr(f"CAST({int(buckets)} AS INT) AS buckets")
            layout.coalesce(1).write.mode("overwrite").parquet(self._layout_path(name))
        self._layouts[name] = buckets

    def buckets_for(self, df: DataFrame, name: str | None, key: Sequence[str] | None) -> int:
        """The number of buckets that rows of ``df`` get in table ``name``, or in a new table."""
        if name and self.exists(name):
            return self.stored_buckets(name)
        if not self.buckets or not key:
            return 0
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        # Unknown sizes are reported as huge ones.
        return max(int(self.buckets), -(-size // BUCKET_BYTES)) if size < 1 << 60 else int(self.buckets)

    def _ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION '{self.root}/_catalog'"
        )

    def _registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _register(self, name: str, schema, key: Sequence[str]) -> None:
        """Declare the stored files of ``name`` as a bucketed table (a new session)."""
        self._ensure_database()
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(_quote(k) for k in key)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.stored_buckets(name)} BUCKETS "
            f"LOCATION '{self.path(name)}'"
        )

    def _save(
        self, df: DataFrame, name: str, key: Sequence[str], mode: str, buckets: int, by_bucket: bool = False
    ) -> None:
        self._ensure_database()
        if mode == "append" and not self._registered(name):
            try:
                stored = self.spark.read.parquet(self.path(name)).schema
            except AnalysisException:
                stored = None
            if stored is not None:
                self._register(name, stored, key)
        # One task per bucket, so each write adds one file per bucket instead of one per
        # task and bucket (Spark's bucket id is the same hash as this partitioning).
        if not by_bucket:
            df = df.repartition(buckets, *key)
        (
            df.write.mode(mode)
            .format("parquet")
            .option("compression", COMPRESSION)
            .bucketBy(buckets, *key)
            .sortBy(*key)
            .option("path", self.path(name))
            .saveAsTable(self.table_name(name))
        )

    def write(
        self, df: DataFrame, name: str, key: Sequence[str] | None = None, *, placed: int | None = None
    ) -> None:
        """Store ``df`` as table ``name``, replacing whatever was stored there.

        ``placed`` says that its rows already lie in that many partitions by ``key``.
        """
        buckets = placed or self.buckets_for(df, None, key)
        self._digests.pop(name, None)
        known = self._known_buckets(name)
        if buckets != known and (known == UNKNOWN or self.exists(name)):
            # Until the new files are there, nobody may append by the old layout.
            self._set_layout(name, UNKNOWN)
        if buckets:
            self._save(df, name, key, "overwrite", buckets, by_bucket=bool(placed))
        else:
            df.write.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)
        self._set_layout(name, buckets)

    def append(
        self, df: DataFrame, name: str, key: Sequence[str] | None = None, *, by_bucket: bool = False
    ) -> None:
        """Add ``df`` to table ``name``.

        ``by_bucket`` says that each bucket's rows already lie in one task, because they were
        placed like that or come out of a shuffled join with this table's stored keys, so no
        extra shuffle is needed to keep one file per bucket and write.
        """
        if not self.exists(name):
            self.write(df, name, key)
        elif buckets := self.stored_buckets(name):
            self._save(df, name, key, "append", buckets, by_bucket=by_bucket)
        else:
            df.write.mode("append").parquet(self.path(name), compression=COMPRESSION)

    def read(self, name: str) -> DataFrame:
        if self.stored_buckets(name) and self._registered(name):
            # Another session (a streaming micro-batch) may have appended files since
            # this session last listed the table.
            self.spark.catalog.refreshTable(self.table_name(name))
            return self.spark.table(self.table_name(name))
        return self.spark.read.parquet(self.path(name))

    def read_keys(self, name: str, key: Sequence[str]) -> DataFrame:
        """The stored key columns, read bucket by bucket when the table is bucketed."""
        if self.stored_buckets(name) and not self._registered(name):
            self._register(name, self.spark.read.parquet(self.path(name)).schema, key)
        return self.read(name).select(*key)

    def exists(self, name: str) -> bool:
        if self.stored_buckets(name) and self._registered(name):
            return True
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def digest_length(self, name: str, column: str) -> int | None:
        """How long the stored hashes are, which tells their algorithm; None without rows."""
        if name not in self._digests:
            row = self.read(name).select(column).first()
            if row is None:
                return None
            self._digests[name] = len(row[0])
        return self._digests[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in names}

    def register_views(self, names: Iterable[str]) -> list[str]:
        """Register stored tables as temporary views under their names, for SQL users."""
        names = list(names)
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names


def run_concurrently(tasks: Mapping[str, Callable[[], object]], threads: int = DEFAULT_THREADS):
    """Run independent Spark actions from a few threads; return results by name.

    Spark schedules jobs from different threads side by side, so small tables do not
    wait for large ones. Any failure is raised after all tasks have finished.
    """
    if threads <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

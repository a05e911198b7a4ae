"""The landing zone: raw sources resolved by logical name and read with a declared schema.

A source is addressed the way the model describes it, by a group and a table
(``LANDING.RAW_ORDERS``) or a three-part name (``LAKE.LANDING.RAW_ORDERS``). Its last
part, lower-cased, is the stored table under the landing root. Every read uses the
declared schema, so Spark never infers types, and a file whose columns do not fit
the declaration is rejected before any data is read (only the Parquet footers are
looked at, by Spark tasks where there are several).

The landing zone is append-only: each row carries ``LANDED_AT``. A snapshot of a
source as it stood at some moment, or the slice that landed in one window, is a
filter on that column, which Spark pushes into the Parquet scan as row-group
statistics. A large landing folder is usually also partitioned by landing day
(``raw_orders/LANDED_DATE=2024-01-31/...``); that column is accepted beside the
declared ones, and the slices filter on it as well, so a window reads only the
folders of its days instead of every file's footer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashvault.sources.files import check_files, files_of, misfits, record_checked, unchecked

LANDED_AT = "LANDED_AT"
# Optional partition column of a landing folder: the calendar day of LANDED_AT.
LANDED_DATE = "LANDED_DATE"

# Column of streamed rows with the URI of their file.
ROW_FILE = "__hv_file"

# Declared schemas of the raw sources, in stored column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "RAW_CUSTOMERS": T.StructType(
        [
            T.StructField("CUSTOMER_ID", T.LongType()),
            T.StructField("FIRST_NAME", T.StringType()),
            T.StructField("LAST_NAME", T.StringType()),
            T.StructField("CUSTOMER_EMAIL", T.StringType()),
            T.StructField("CITY", T.StringType()),
            T.StructField("COUNTRY", T.StringType()),
            T.StructField("CREATED_DATE", T.DateType()),
            T.StructField("LANDED_AT", T.TimestampNTZType()),
        ]
    ),
    "RAW_ORDERS": T.StructType(
        [
            T.StructField("ORDER_ID", T.LongType()),
            T.StructField("CUSTOMER_ID", T.LongType()),
            T.StructField("PRODUCT_ID", T.LongType()),
            T.StructField("STORE_KEY", T.StringType()),
            T.StructField("ORDER_DATE", T.DateType()),
            T.StructField("TOTAL_PRICE", T.DecimalType(12, 2)),
            T.StructField("ORDER_STATE", T.StringType()),
            T.StructField("LANDED_AT", T.TimestampNTZType()),
        ]
    ),
    "RAW_PRODUCTS": T.StructType(
        [
            T.StructField("PRODUCT_ID", T.LongType()),
            T.StructField("SUPPLIER_ID", T.LongType()),
            T.StructField("LANDED_AT", T.TimestampNTZType()),
        ]
    ),
}

RAW_SOURCES = tuple(RAW_SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored source does not fit its declared schema."""


def table_of(source_name: str) -> str:
    """Logical source name (one, two or three parts) to its upper-case table name."""
    return source_name.strip().split(".")[-1].strip().upper()


class LandingZone:
    """Raw sources stored under one root, one table per ``<name><suffix>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType] | None = None,
        suffix: str = ".parquet",
        checked: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(RAW_SCHEMAS if schemas is None else schemas)
        self.suffix = suffix
        # Folder in which files that fit are recorded, so that later sessions skip them.
        self.checked = checked and checked.rstrip("/")
        self._verified: dict[str, T.StructType] = {}

    def path(self, source_name: str) -> str:
        return f"{self.root}/{table_of(source_name).lower()}{self.suffix}"

    def declared_schema(self, source_name: str) -> T.StructType | None:
        return self.schemas.get(table_of(source_name))

    def stored_schema(self, source_name: str) -> T.StructType:
        """Schema in the stored files (footers only); raises if the source is missing."""
        return self.spark.read.parquet(self.path(source_name)).schema

    def source_columns(self, names) -> dict[str, list[str]]:
        """Stored columns of each named source by table name; missing sources are left out."""
        found = {}
        for table in sorted({table_of(name) for name in names if name}):
            try:
                found[table] = self.stored_schema(table).fieldNames()
            except AnalysisException as error:
                if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                    raise
        return found

    def verify(self, source_name: str) -> T.StructType:
        """Check the columns of every stored file against the declaration (footers only);
        return the declared schema."""
        declared = self.declared_schema(source_name)
        stored = self.spark.read.parquet(self.path(source_name))
        if declared is None:
            return stored.schema
        problems = [problem for _, problem in misfits(declared, stored.schema, besides=[LANDED_DATE])]
        if LANDED_DATE in stored.columns and not isinstance(stored.schema[LANDED_DATE].dataType, T.DateType):
            problems.append(f"partition column {LANDED_DATE} is {stored.schema[LANDED_DATE].dataType.simpleString()}, not date")
        if not problems and len(stored.inputFiles()) > 1:
            files = files_of(self.spark, self.path(source_name))
            if record := self.checked and f"{self.checked}/{table_of(source_name)}":
                files = unchecked(files, record)
            found = check_files(files, declared, besides=[LANDED_DATE]).where("PROBLEM IS NOT NULL").limit(20).collect()
            problems = [f"{row['PROBLEM']} in {row['path']}" for row in found]
            if record and not problems:
                record_checked(files, record)
        if problems:
            raise SchemaMismatch(f"{table_of(source_name)}: " + "; ".join(problems[:20]))
        return declared

    def read(self, source_name: str, verify: bool = True) -> DataFrame:
        """Read a source with its declared schema; every row and value as delivered.

        The stored schema is checked once per source and zone; later reads of the same
        source skip the extra listing of its files.
        """
        table = table_of(source_name)
        if not verify:
            schema = self.declared_schema(source_name)
        elif table in self._verified:
            schema = self._verified[table]
        else:
            schema = self._verified[table] = self.verify(source_name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(source_name))

    def source(self, group: str, table: str) -> DataFrame:
        """Resolve ``group.table`` the way a model names a source, and read it."""
        return self.read(f"{group}.{table}")

    def read_stream(self, source_name: str, max_files_per_trigger: int | None = None):
        """Read a landing folder of files as a stream with the declared schema.

        Files that are there already are checked; an empty folder is fine. Each row also names
        its file, so that :func:`hashvault.streaming.refresh_stream.refresh_stream` can check
        the files that arrive later.
        """
        schema = self.declared_schema(source_name)
        if schema is None:
            raise ValueError(f"a stream needs a declared schema for {source_name}")
        try:
            self.verify(source_name)
        except AnalysisException as error:
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(self.path(source_name)).withColumn(ROW_FILE, F.col("_metadata.file_path"))

    def sources(self, names=RAW_SOURCES) -> dict[str, DataFrame]:
        return {table_of(n): self.read(n) for n in names}

    def register_views(self, names=RAW_SOURCES) -> list[str]:
        """Register each source as a temporary view under its table name (the staging layer).

        The views are lazy: SQL over them plans against the Parquet files with the
        declared schemas, with the same pruning and pushdown as the DataFrame API.
        """
        registered = []
        for name, df in self.sources(names).items():
            df.createOrReplaceTempView(name)
            registered.append(name)
        return registered


def _ts(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def _day_of(moment) -> Column:
    return F.to_date(_ts(moment))


def _with_days(df: DataFrame, condition: Column, days: Column | None) -> DataFrame:
    """Filter on ``LANDED_AT``; on a day-partitioned source, also on its day folders."""
    if days is not None and LANDED_DATE in df.columns:
        condition = condition & days
    return df.where(condition)


def landed_before(df: DataFrame, moment) -> DataFrame:
    """The source as it stood just before ``moment``: rows landed strictly earlier."""
    day = F.col(LANDED_DATE)
    return _with_days(df, F.col(LANDED_AT) < _ts(moment), day <= _day_of(moment))


def landed_from(df: DataFrame, moment) -> DataFrame:
    """Rows landed at or after ``moment``."""
    day = F.col(LANDED_DATE)
    return _with_days(df, F.col(LANDED_AT) >= _ts(moment), day >= _day_of(moment))


def landed_until(df: DataFrame, moment) -> DataFrame:
    """Rows landed at or before ``moment``."""
    day = F.col(LANDED_DATE)
    return _with_days(df, F.col(LANDED_AT) <= _ts(moment), day <= _day_of(moment))


def landed_on(df: DataFrame, first_day: dt.date, last_day: dt.date | None = None) -> DataFrame:
    """Rows that landed on the calendar days ``first_day`` .. ``last_day`` (inclusive)."""
    last_day = last_day or first_day
    day = F.col(LANDED_DATE)
    return _with_days(
        df,
        (F.col(LANDED_AT) >= _ts(first_day)) & (F.col(LANDED_AT) < _ts(last_day + dt.timedelta(days=1))),
        (day >= F.lit(first_day)) & (day <= F.lit(last_day)),
    )

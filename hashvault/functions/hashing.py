"""Deterministic hash keys and hashdiffs.

A vault hash is the hex digest of the text of one or more columns. Each value is
cast to text, NULL becomes the empty string, and the texts are joined by ``|`` in
the order given. Nothing is trimmed, case-folded or escaped, so the text is a
byte-exact rule: ``('a|b', 'c')`` and ``('a', 'b|c')`` share a digest, NULL and
``''`` share a digest, and swapping two columns changes the digest.

Everything here builds a plain Spark ``Column`` from built-in functions, so the
digest runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"

# Digest functions a project may choose; the setting names one of them.
_DIGESTS = {
    "MD5": lambda text: F.md5(text),
    "SHA1": lambda text: F.sha1(text),
    "SHA256": lambda text: F.sha2(text, 256),
}

# Spellings accepted for each digest setting.
_ALIASES = {
    "MD5": "MD5",
    "SHA1": "SHA1",
    "SHA-1": "SHA1",
    "SHA_1": "SHA1",
    "SHA256": "SHA256",
    "SHA-256": "SHA256",
    "SHA_256": "SHA256",
    "SHA2": "SHA256",
    "SHA2_256": "SHA256",
}

DIGEST_HEX_LENGTH = {"MD5": 32, "SHA1": 40, "SHA256": 64}


def normalize_algorithm(name: str) -> str:
    """Return the canonical digest name, or raise ``ValueError`` for anything not allowed."""
    if not isinstance(name, str):
        raise ValueError(f"hash algorithm must be a string, got {name!r}")
    canonical = _ALIASES.get(name.strip().upper())
    if canonical is None:
        raise ValueError(f"unsupported hash algorithm {name!r}; allowed: MD5, SHA1, SHA256")
    return canonical


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_text(columns: Sequence[str | Column]) -> Column:
    """The text a hash is taken over: each value as text, NULL as '', joined by '|'."""
    if not columns:
        raise ValueError("a hash needs at least one column")
    parts = [F.coalesce(as_column(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(SEPARATOR, *parts)


def hash_columns(columns: Sequence[str | Column], algorithm: str = "MD5") -> Column:
    """Lower-case hex digest of :func:`hash_text` under the chosen algorithm."""
    return _DIGESTS[normalize_algorithm(algorithm)](hash_text(columns))


def packed(hash_column: str | Column) -> Column:
    """A stored hash in half its length, for grouping and joining: digits don't compress.

    Equal texts are packed alike and different ones differently, also those that aren't
    lower-case hex digests.
    """
    text = as_column(hash_column).cast("string")
    digest = F.unhex(text)
    as_text = F.concat(F.lit(b"\x01"), F.encode(text, "UTF-8"))
    return F.when(F.lower(F.hex(digest)) == text, F.concat(F.lit(b"\x00"), digest)).otherwise(as_text)


def with_hash(
    df: DataFrame, columns: Sequence[str | Column], alias: str, algorithm: str = "MD5"
) -> DataFrame:
    """Add a hash key column named ``alias`` over ``columns``."""
    return df.withColumn(alias, hash_columns(columns, algorithm))


def with_hashdiff(
    df: DataFrame, columns: Sequence[str | Column], alias: str = "HASHDIFF", algorithm: str = "MD5"
) -> DataFrame:
    """Add a payload hash; the same digest as :func:`with_hash`, named for its use."""
    return with_hash(df, columns, alias, algorithm)


# Types whose text is never empty and never holds the separator, so distinct
# values always give distinct hash texts. Zoned timestamps are not among them: when the
# clocks go back, two instants share one text.
_SEPARATOR_FREE = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DecimalType,
    T.DateType,
    T.TimestampNTZType,
    T.BooleanType,
)


def text_is_ambiguous(schema: T.StructType, columns: Iterable[str]) -> Column | None:
    """Whether a row's values of ``columns`` may share their hash text with other values.

    Only texts that are NULL, empty or hold the separator can do that, and only with one
    another. None where a column is of a type that allows no such statement.
    """
    ambiguous = F.lit(False)
    for column in columns:
        kind = schema[column].dataType
        if isinstance(kind, T.StringType):
            text = F.coalesce(F.col(column), F.lit(""))
            ambiguous = ambiguous | (text == "") | text.contains(SEPARATOR)
        elif not isinstance(kind, _SEPARATOR_FREE):
            return None
    return ambiguous


def text_is_injective(schema: T.StructType, columns: Iterable[str], non_null: bool) -> bool:
    """True when distinct value tuples of ``columns`` can never share a hash text.

    With every column of a separator-free type the text is injective even with NULLs.
    When the columns are known non-NULL, one free-text column among separator-free
    ones is still injective, since the other fields fix where it starts and ends.
    Floating point is excluded because Spark treats -0.0 and 0.0 as one value.
    """
    cols = list(columns)
    types = [schema[c].dataType for c in cols]
    free_text = [t for t in types if not isinstance(t, _SEPARATOR_FREE)]
    if not free_text:
        return True
    if non_null and len(free_text) == 1 and isinstance(free_text[0], T.StringType):
        return True
    return False

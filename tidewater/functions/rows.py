"""Row fingerprints for finding exact copies without shuffling whole rows.

Deduplicating a wide row (a session with its hits array, a web page) by
comparing every column means shuffling every byte of it.  Two independent
64-bit xxHash values over all columns form a 128-bit fingerprint; equal rows
always share it, and a collision between different rows is about as likely as
n^2 / 2^129, far below one in a trillion rows.  Jobs shuffle the fingerprint
plus only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(value: Column, kind: T.DataType) -> list[Column]:
    """Which parts of ``value`` are NULL, nested fields and array elements included.

    The hash functions skip NULLs, so without these flags a value and a NULL
    that change places would hash alike.
    """
    flags = [value.isNull()]
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            flags += _missing(value.getField(field.name), field.dataType)
    elif isinstance(kind, T.ArrayType):
        flags += [F.size(value), F.transform(value, lambda item: F.struct(*_missing(item, kind.elementType)))]
    return flags


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 128-bit hash of the listed columns (all columns by default) and of where they are NULL, as a struct of two longs."""
    names = columns or df.columns
    cols = [F.col(f"`{c}`") for c in names]
    cols += [flag for c, col in zip(names, list(cols)) for flag in _missing(col, df.schema[c].dataType)]
    return F.struct(
        F.xxhash64(*cols).alias("h1"),
        F.xxhash64(F.lit("tidewater-second-hash"), *cols).alias("h2"),
    )


def distinct_rows(df: DataFrame, keep: list[str | Column]) -> DataFrame:
    """One row per distinct full row of ``df``, carrying only the ``keep`` columns.

    Copies share their fingerprint, so dropping duplicates on it keeps exactly
    one of each set of identical rows; the kept columns are equal within the set.
    """
    fp = row_fingerprint(df).alias("_fp")
    return df.select(*keep, fp).dropDuplicates(["_fp"]).drop("_fp")


def stable_draw(df: DataFrame, seed: int) -> Column:
    """A number from 0 to below 1 that depends on nothing but the row's own values and ``seed``.

    Rows drawn below a rate are a sample of that rate: the same on every run
    and however ``df`` is stored, with equal rows in or out together, and part
    of the sample of any larger rate.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_fingerprint(df)), 11) / F.lit(float(1 << 53))

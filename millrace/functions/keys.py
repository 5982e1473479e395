"""Promotion expressions: surrogate keys, unit ids, casts and the row mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import FLOAT_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*columns: Column | str, sep: str = "") -> Column:
    """Lower-case hex MD5 of the key fields joined with ``sep`` (default none).

    Missing fields are skipped, as SQL ``CONCAT`` does.  With no separator,
    ('P1', '11') and ('P11', '1') give the same key; that is kept so ids agree
    with existing production tables.
    """
    return F.md5(F.concat_ws(sep, *[_col(c) for c in columns]))


def concat_id(*columns: Column | str) -> Column:
    """Untruncated unit id: the fields joined with no separator, nulls skipped."""
    return F.concat_ws("", *[_col(c) for c in columns])


def to_varchar(c: Column | str, length: int) -> Column:
    """Text cut to its first ``length`` characters (code points)."""
    return F.substring(_col(c).cast("string"), 1, length)


def to_double(c: Column | str) -> Column:
    """An 8-byte float; text that is not a decimal number, such as ``1d`` or ``Infinity``, fails the job."""
    text = _col(c).cast("string")
    wrong = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
    return F.when(text.isNull() | text.rlike(FLOAT_PATTERN), text.cast("double")).otherwise(wrong)


def row_mean(*columns: Column | str) -> Column:
    """Mean of the values in one row; null when any is null."""
    cols = [_col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))

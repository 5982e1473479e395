"""Long-form helpers: one row per (key, column) from wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "measure",
         value: str = "value", cast: str | None = "double") -> DataFrame:
    """One row per input row and column, nulls kept, names as text."""
    cells = F.array(*[F.struct(F.lit(c).alias(name),
                               (F.col(c).cast(cast) if cast else F.col(c)).alias(value))
                      for c in columns])
    return df.select(*ids, F.inline(cells))

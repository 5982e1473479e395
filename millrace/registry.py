"""Record families: their expected headers and how each is promoted.

A family is data, not code.  The expected header comes from the schema registry
table (family, col_pos, col_name); the promotion spec says which columns form the
surrogate key, how long each production text column may be and which measures a
merge overwrites.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_COLUMN = "Production Code"

# Expected headers of the three families, in order (used when no registry table
# is given; the table holds the same lists).
DEFAULT_HEADERS = {
    "CD": ["Production Code", "Unit ID", "Column A Stage A", "Column B Stage A",
           "Column C Stage A", "Column D Stage A"],
    "AB": ["Production Code", "Parent ID", "Child Position", "Operator",
           "Column A Stage A", "Column B Stage A"],
    "EF": ["Production Code", "Parent ID", "Child Position", "Comment",
           "Column A Stage A", "Column B Stage A", "Column C Stage A"],
}

# Text columns every staging row may carry and the measures, in staging order.
STAGING_TEXT_COLUMNS = ["production_code", "unit_id", "parent_id", "child_position",
                        "operator", "comment"]
STAGING_MEASURES = ["column_a_stage_a", "column_b_stage_a", "column_c_stage_a",
                    "column_d_stage_a"]

# Production column limits in characters (code points), from the promotion casts:
# production_code varchar(5), unit_id varchar(25) for CD, parent_id varchar(25),
# child_position varchar(5), operator and comment varchar(255).
TEXT_LIMITS = {"production_code": 5, "unit_id": 25, "parent_id": 25,
               "child_position": 5, "operator": 255, "comment": 255}

# The EF pivot: exact label text -> production column.
EF_LABELS = {"Comment": "comment", "test": "test", "This is not Real": "this_is_not_real"}


def snake_name(name: str) -> str:
    """Staging column name of a registry column: 'Unit ID' -> 'unit_id'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


@dataclass(frozen=True)
class Promotion:
    """How one family's staging rows become production rows."""

    family: str
    key_columns: tuple[str, ...]          # untruncated, joined with no separator
    text_columns: tuple[str, ...]         # production text columns, cut to TEXT_LIMITS
    builds_unit_id: bool                  # unit_id = parent_id || child_position
    measures: tuple[str, ...]             # measures copied to production as DOUBLE
    updated: tuple[str, ...]              # columns a merge overwrites on a match
    production_columns: tuple[str, ...] = field(default=())


PROMOTIONS = {
    "CD": Promotion(
        family="CD",
        key_columns=("production_code", "unit_id"),
        text_columns=("production_code", "unit_id"),
        builds_unit_id=False,
        measures=tuple(STAGING_MEASURES),
        updated=tuple(STAGING_MEASURES),
        production_columns=("id", "production_code", "unit_id", *STAGING_MEASURES, "updated_at"),
    ),
    "AB": Promotion(
        family="AB",
        key_columns=("production_code", "parent_id", "child_position", "operator"),
        text_columns=("production_code", "parent_id", "child_position", "operator"),
        builds_unit_id=True,
        measures=("column_a_stage_a",),
        updated=("column_a_stage_a",),
        production_columns=("id", "production_code", "parent_id", "child_position", "unit_id",
                            "operator", "column_a_stage_a", "updated_at"),
    ),
    "EF": Promotion(
        family="EF",
        key_columns=("production_code", "parent_id", "child_position"),
        text_columns=("production_code", "parent_id", "child_position", "comment"),
        builds_unit_id=True,
        measures=("column_a_stage_a", "column_b_stage_a", "column_c_stage_a"),
        updated=tuple(EF_LABELS.values()),
        production_columns=("id", "production_code", "parent_id", "child_position", "unit_id",
                            *EF_LABELS.values(), "updated_at"),
    ),
}


@dataclass(frozen=True)
class Registry:
    """Expected headers per family, in column order."""

    headers: dict[str, tuple[str, ...]]

    @classmethod
    def default(cls) -> "Registry":
        return cls({k: tuple(v) for k, v in DEFAULT_HEADERS.items()})

    @classmethod
    def from_table(cls, registry: DataFrame) -> "Registry":
        """Read a (family, col_pos, col_name) table.

        The registry is configuration: a handful of rows that do not grow with the
        data, so it is read to the driver once to generate column expressions.
        """
        rows = registry.select("family", "col_pos", "col_name").collect()
        headers: dict[str, list[str]] = {}
        for fam, _, name in sorted({(r["family"], r["col_pos"], r["col_name"]) for r in rows}):
            headers.setdefault(fam, []).append(name)
        return cls({k: tuple(v) for k, v in headers.items()})

    @property
    def families(self) -> list[str]:
        return sorted(self.headers)

    def staging_columns(self, family: str) -> list[str]:
        return [snake_name(c) for c in self.headers[family]]

    def position(self, family: str, staging_column: str) -> int | None:
        """1-based position of a staging column in the family's header, or None."""
        cols = self.staging_columns(family)
        return cols.index(staging_column) + 1 if staging_column in cols else None

    def code_position(self, family: str) -> int:
        return list(self.headers[family]).index(CODE_COLUMN) + 1

    def as_frame(self, spark) -> DataFrame:
        """One row per family: family, expected ARRAY<STRING>, expected_width."""
        rows = [F.struct(F.lit(fam).alias("family"),
                         F.array(*[F.lit(c) for c in cols]).alias("expected"))
                for fam, cols in sorted(self.headers.items())]
        return (spark.range(1).select(F.inline(F.array(*rows)))
                .withColumn("expected_width", F.size("expected")))

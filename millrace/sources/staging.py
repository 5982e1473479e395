"""Staging tables: one Parquet dataset per family, partitioned by stg_table.

Staging rows are stored as text (the loader's typed text; measures as number
text), with processing_ts and source_file.  ``stg_table`` keeps its case
('stg_EF001' and 'stg_ef001' are different tables), which a partition value does
and a catalog table name would not.  No change rewrites earlier loads.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.registry import STAGING_MEASURES, STAGING_TEXT_COLUMNS, Registry
from millrace.sources.tables import STAGING_TABLES
from millrace.sources.versioned import list_dirs, list_files, path_exists, read_text, write_new

UNIFIED_STAGING = ["family", "stg_table", "source_file", *STAGING_TEXT_COLUMNS,
                   *STAGING_MEASURES, "processing_ts"]


def family_columns(registry: Registry, family: str) -> list[str]:
    """Stored columns of a family's staging table, in table order."""
    return ["stg_table", "source_file", *registry.staging_columns(family), "processing_ts"]


def to_stored(staged_all: DataFrame, registry: Registry, family: str) -> DataFrame:
    """A family's staged rows as stored: text columns, measures as number text."""
    cols = []
    for c in family_columns(registry, family):
        cols.append(F.col(f"{c}_text").alias(c) if c in STAGING_MEASURES else F.col(c))
    return staged_all.where(F.col("family") == family).select(*cols)


def unify(stored: DataFrame, family: str, measures_as_double: bool = False) -> DataFrame:
    """A family's stored rows under the unified staging columns."""
    out = []
    for c in UNIFIED_STAGING:
        if c == "family":
            out.append(F.lit(family).alias("family"))
        elif c in stored.columns:
            v = F.col(c)
            if c in STAGING_MEASURES and measures_as_double:
                v = v.cast("double")
            out.append(v.alias(c))
        else:
            out.append(F.lit(None).cast("double" if (c in STAGING_MEASURES and measures_as_double)
                                        else "string").alias(c))
    return stored.select(*out)


class StagingStore:
    """Family staging datasets under one root, over optional base tables.

    base maps a family to an existing staging DataFrame (earlier loads kept
    elsewhere, read-only).  Each append writes a folder ``<root>/<stg_x>/run=<id>/``,
    which readers see once its success marker is there, so an append that stops
    half way adds nothing.

    Changes other than appends go through a manifest, a small file that readers take
    in its newest version.  It names, for each family, the folders that were there
    when it was written, in order, and what holds for them:

    - ``withdrawn``: lists of source files whose rows in the first ``upto`` folders
      are gone.  New rows for these files come with the same manifest, so readers see
      the old rows of all families or the new ones, never both or neither.
    - ``compacted``: a folder that stands for the first ``upto`` folders.  These stay
      where they are, as the archive of all loads.
    - ``files``: every source file staged so far with its latest load, also of loads
      of which nothing is left in the tables.

    One writer at a time: of two that write the next manifest, the second fails.
    """

    def __init__(self, spark: SparkSession, root: str, registry: Registry,
                 base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = registry
        self.base = base or {}

    def path(self, family: str) -> str:
        return f"{self.root}/{STAGING_TABLES[family]}"

    def append(self, stored: DataFrame, family: str) -> None:
        stored.write.mode("errorifexists").partitionBy("stg_table").parquet(f"{self.path(family)}/run={uuid.uuid4().hex}")

    def committed(self, family: str) -> list[str]:
        """Folders of the family's finished appends."""
        runs = [f"{self.path(family)}/{name}" for name in list_dirs(self.spark, self.path(family)) if name.startswith("run=")]
        return [run for run in runs if path_exists(self.spark, f"{run}/_SUCCESS")]

    # ------------------------------------------------------------ manifest

    def _manifests(self) -> list[int]:
        names = list_files(self.spark, f"{self.root}/manifest")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def manifest(self) -> dict:
        """The newest manifest, with the folders that were appended since."""
        found = self._manifests()
        state = (json.loads(read_text(self.spark, f"{self.root}/manifest/{found[-1]:08d}.json")) if found
                 else {"parts": {fam: [""] for fam in STAGING_TABLES}, "withdrawn": [], "compacted": None, "files": None})
        for fam, parts in state["parts"].items():   # "" is the base table
            parts += sorted({run.removeprefix(self.path(fam) + "/") for run in self.committed(fam)} - set(parts))
        return state

    def _publish(self, state: dict) -> None:
        write_new(self.spark, f"{self.root}/manifest/{max(self._manifests(), default=0) + 1:08d}.json", json.dumps(state))

    def replace_files(self, rows: dict[str, DataFrame], files: DataFrame) -> None:
        """Put ``rows`` (stored rows by family) in place of all rows of ``files`` (source_file), in one step.

        After a compaction, rows that it had retired count again, as those that had won over them may be gone.
        """
        state, name = self.manifest(), uuid.uuid4().hex
        upto = {fam: len(parts) for fam, parts in state["parts"].items()}
        files.select("source_file").distinct().write.parquet(f"{self.root}/withdrawn/{name}")
        for fam, new in rows.items():
            new.write.partitionBy("stg_table").parquet(f"{self.path(fam)}/swap={name}")
            state["parts"][fam].append(f"swap={name}")
        self._publish(state | {"withdrawn": [*state["withdrawn"], {"files": name, "upto": upto}], "compacted": None})

    def compact(self, rows: dict[str, DataFrame]) -> None:
        """Let ``rows`` (stored rows by family) stand for all loads so far, which stay in the archive."""
        state, name = self.manifest(), uuid.uuid4().hex
        for fam, left in rows.items():
            left.write.partitionBy("stg_table").parquet(f"{self.path(fam)}/compact={name}")
        self.staged_files().write.parquet(f"{self.root}/files/{name}")
        self._publish(state | {"compacted": {"folder": f"compact={name}", "upto": {f: len(p) for f, p in state["parts"].items()}}, "files": name})

    def staged_files(self) -> DataFrame:
        """Every source file that was ever staged, with the processing_ts of its latest load."""
        rows = self.read_all().select("source_file", "processing_ts")
        if name := self.manifest()["files"]:
            rows = rows.unionByName(self.spark.read.schema("source_file STRING, processing_ts TIMESTAMP").parquet(f"{self.root}/files/{name}"))
        return rows.groupBy("source_file").agg(F.max("processing_ts").alias("processing_ts"))

    # ------------------------------------------------------------ reading

    def _folders(self, family: str, names: list[str]) -> DataFrame:
        """Rows of some of a family's folders, in table order."""
        cols = family_columns(self.registry, family)
        schema = ", ".join(f"{c} {'TIMESTAMP' if c == 'processing_ts' else 'STRING'}" for c in cols)
        parts = [self.base[family].select(*cols)] if "" in names and family in self.base else []
        # Folders of one kind share a partition column, which is left out.
        for kind in ("run=", "swap=", "compact="):
            if paths := [f"{self.path(family)}/{n}" for n in names if n.startswith(kind)]:
                parts.append(self.spark.read.schema(schema).option("basePath", self.path(family)).parquet(*paths).select(*cols))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def read(self, family: str, archived: bool = False) -> DataFrame:
        """A family's staging table, in table order; with ``archived`` also the rows that a compaction retired."""
        state = self.manifest()
        names, start, out = state["parts"][family], 0, []
        if state["compacted"] and not archived:
            start = state["compacted"]["upto"][family]
            out.append(self._folders(family, [state["compacted"]["folder"]]))
        # Folders between two withdrawals have lost the files of the same later ones.
        for i, step in enumerate(state["withdrawn"]):
            if step["upto"][family] > start:
                lists = [f"{self.root}/withdrawn/{later['files']}" for later in state["withdrawn"][i:]]
                gone = self.spark.read.schema("source_file STRING").parquet(*lists)
                out.append(self._folders(family, names[start:step["upto"][family]]).join(gone, "source_file", "left_anti"))
                start = step["upto"][family]
        cols = family_columns(self.registry, family)
        return reduce(DataFrame.unionByName, [df.select(*cols) for df in [*out, self._folders(family, names[start:])]])

    def read_all(self, measures_as_double: bool = False) -> DataFrame:
        return reduce(DataFrame.unionByName,
                      [unify(self.read(f), f, measures_as_double) for f in STAGING_TABLES])


def read_staging(tables_by_family: dict[str, DataFrame], name: str) -> DataFrame:
    """Every row of the staging table called ``name`` (exact, case-sensitive)."""
    parts = [unify(df.where(F.col("stg_table") == name), fam) for fam, df in tables_by_family.items()]
    return reduce(DataFrame.unionByName, parts)

"""Drop lines that many documents share, such as menus, notices and licence text.

How many documents hold each line is kept in levelled sorted runs of line hashes,
as files on shared storage.  A batch of documents anti-joins the runs, so lines
already known as common are not counted again, and adds its own counts as a new
run.  When a level has enough runs they are merged into one of the next level, so
each count is rewritten only a few times however many batches come.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.llm.common import SPACE_CHARS, hash_pair, lower_ascii, stored
from millrace.session import new_work_dir

BATCHES = 4
FANOUT = 4


def line_keys(text: Column, min_chars: int) -> Column:
    """For each line of a text the hash pair of its key, null where the key is too short.

    A key is the line in lower case (A to Z) without white space at its ends.
    """
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE_CHARS))
        a, b = hash_pair(bare)
        return F.when(F.char_length(bare) >= min_chars, F.struct(a.alias("a"), b.alias("b")))
    return F.transform(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n", -1), key)


class LineRuns:
    """Counts of documents per line hash (a, b, n_docs) in levels of sorted runs."""

    def __init__(self, spark: SparkSession, common_at: int, fanout: int = FANOUT):
        self.spark, self.common_at, self.fanout = spark, common_at, fanout
        self.root = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def counts(self) -> DataFrame:
        """Documents per line over all runs."""
        paths = [p for level in self.levels for p in level]
        runs = self._read(paths) if paths else self.spark.createDataFrame([], "a LONG, b LONG, n_docs LONG")
        return runs.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """Hashes (a, b) of the lines that enough documents hold."""
        return self.counts().where(F.col("n_docs") >= self.common_at).select("a", "b")

    def add(self, lines: DataFrame) -> None:
        """Add a batch's counts (a, b, n_docs, one row per line) as a run, without lines known as common."""
        fresh = lines.join(self.common().hint("merge"), ["a", "b"], "left_anti") if self.levels else lines
        self._put(fresh, 0)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("a LONG, b LONG, n_docs LONG").parquet(*paths)

    def _put(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/{self.written}"
        self.written += 1
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged = self._read(self.levels[level]).groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._put(merged, level + 1)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The texts without the lines at the given places."""
    def one(text, places):
        if places is None:
            return text
        lines = text.split("\n")
        for i in places:
            lines[i] = None
        return "\n".join(x for x in lines if x is not None)
    return pd.Series([one(t, p) for t, p in zip(texts, dropped)], dtype=object)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text") -> DataFrame:
    """Remove every line whose key at least ``min_docs`` documents hold.

    Returns the rows and columns of ``docs`` with the other lines in ``text``, and
    n_lines (before) and n_dropped.  These two replace columns of the same name.

    Each row counts as a document, also one that repeats another or has no id.  A
    null or empty text is one empty line and comes back as an empty text; lines with
    a key under ``min_chars`` characters always stay.  An empty table stays empty.
    """
    t1, t2 = hash_pair(F.coalesce(F.col(text), F.lit("")))
    # Copies of a text are analysed once and weighed by their number.
    per_text = (docs.select(t1.alias("t1"), t2.alias("t2"), line_keys(F.col(text), min_chars).alias("keys"))
                .groupBy("t1", "t2").agg(F.first("keys").alias("keys"), F.count(F.lit(1)).alias("copies")))
    per_text = stored(per_text, "line-keys")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(BATCHES):
        lines = (per_text.where(F.pmod("t2", F.lit(BATCHES)) == batch)
                 .select(F.explode(F.array_distinct("keys")).alias("k"), "copies").where("k is not null")
                 .groupBy("k.a", "k.b").agg(F.sum("copies").alias("n_docs")))
        runs.add(lines)
    common = stored(runs.common(), "common-lines")
    places = (per_text.select("t1", "t2", F.posexplode("keys").alias("place", "k"))
              .select("t1", "t2", "place", "k.a", "k.b").join(common, ["a", "b"])
              .groupBy("t1", "t2").agg(F.collect_list("place").alias("places")))
    places = stored(places, "common-line-places").select(F.col("t1").alias("u1"), F.col("t2").alias("u2"), "places")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("whole"),
                       t1.alias("t1"), t2.alias("t2"))
    out = rows.join(places, (F.col("t1") == F.col("u1")) & (F.col("t2") == F.col("u2")), "left")
    kept = out.select("row", _without("whole", "places").alias("kept"),
                      (F.length("whole") - F.length(F.replace("whole", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                      F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
    own = [F.col("kept").alias(text) if c == text else F.col("row")[c].alias(c)
           for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return kept.select(*own, "n_lines", "n_dropped")

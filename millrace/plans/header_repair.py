"""Which registry name a column of a renamed file should have, by its header field and its values.

Header repair by position mislabels columns that an export has in another order.  Here a
column whose field is a registry name keeps it.  The others are compared with files whose
header matches: the values of each name there give a distribution, per production code as
measures differ by product, and the names are shared out so that all values together are
as likely as possible.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import FLOAT_PATTERN, null_if_token
from millrace.operators.joins import materialized
from millrace.plans.ingest import Ingest
from millrace.sources.tables import Tables, resolve_run_ts

# Numbers fall into classes whose bounds lie 5% apart.
CLASSES_PER_E = 20
# Weight of a name's values under all codes beside those under one code, in values.
BACKOFF = 20.0
# A value never seen under a name counts as this many, among as many unseen kinds.
UNSEEN, KINDS = 0.5, 200


def value_kind(v: Column) -> Column:
    """A number's sign and size class, or the shape of a text: runs of letters, digits and blanks."""
    d = v.try_cast("double")
    size = F.when(d == 0, F.lit("0")).otherwise(F.concat(F.signum(d).cast("int").cast("string"), F.lit("e"), F.floor(F.ln(F.abs(d)) * CLASSES_PER_E).cast("string")))
    shape = v
    for pattern, sign in ((r"\p{L}+", "a"), (r"\p{Nd}+", "9"), (r"\s+", " ")):
        shape = F.regexp_replace(shape, pattern, sign)
    return F.when(v.rlike(FLOAT_PATTERN), size).otherwise(F.concat(F.lit("t"), F.left(shape, F.lit(8))))


def share_names(scores: list[tuple[int, str, float]]) -> dict[int, str]:
    """The one-to-one choice of a name per column with the greatest sum of scores."""
    options: dict[int, list[tuple[str, float]]] = {}
    for pos, name, score in sorted(scores):
        options.setdefault(pos, []).append((name, score))
    best: dict[frozenset, tuple[float, dict[int, str]]] = {frozenset(): (0.0, {})}
    for pos, names in options.items():
        longer: dict[frozenset, tuple[float, dict[int, str]]] = {}
        for used, (total, chosen) in best.items():
            for name, score in names:
                key = used | {name}
                if name not in used and (key not in longer or longer[key][0] < total + score):
                    longer[key] = (total + score, chosen | {pos: name})
        best = longer
    return next(iter(best.values()))[1]


def _share(file: pd.DataFrame) -> pd.DataFrame:
    chosen = share_names(list(zip(file["col_pos"], file["name"], file["score"])))
    return pd.DataFrame({"source_file": file["source_file"].iloc[0], "col_pos": list(chosen), "fitting": list(chosen.values())})


def misplaced_columns(ingest: Ingest) -> DataFrame:
    """One row per column of each renamed file: its header field, name by position and best name.

    Values are counted per file, column, code and kind before anything else, so the size of
    a file does not matter after the first grouping.  Only a file's scores (columns times
    names) reach Python.
    """
    names = F.broadcast(ingest.registry.as_frame(ingest.listing.sparkSession).select("family", "expected"))
    files = ingest.profile.where("header_check IN ('match', 'renamed')").select("source_file", "header", "family", "header_check").join(names, "family")
    header_name = F.get("header", F.col("pos0"))
    known = F.array_contains("expected", header_name) & (F.size(F.filter("header", lambda h: h == header_name)) == 1)
    columns = files.where("header_check = 'renamed'").select("*", F.posexplode("expected").alias("pos0", "position_name")).select(
        "source_file", "family", "expected", (F.col("pos0") + 1).alias("col_pos"), header_name.alias("header_name"), "position_name", known.alias("known"))
    columns = materialized(columns, "renamed-columns")
    left = columns.where("known").groupBy("source_file").agg(F.collect_set("header_name").alias("taken"))
    left = (columns.where("not known").join(left, "source_file", "left")
            .select("source_file", "family", "col_pos", "position_name", F.explode(F.array_except("expected", F.coalesce("taken", F.array().cast("array<string>")))).alias("name")))

    cells = ingest.records.where("header_check IN ('match', 'renamed')").select(
        "source_file", "family", "header_check", F.coalesce(F.get("raw", F.col("code_pos") - 1), F.lit("")).alias("code"), F.posexplode("raw").alias("pos0", "value"))
    value = null_if_token(F.col("value"))
    counts = materialized(cells.where(value.isNotNull()).groupBy("source_file", "family", "header_check", "code", (F.col("pos0") + 1).alias("col_pos"), value_kind(value).alias("kind"))
                          .agg(F.count(F.lit(1)).alias("n")), "value-kinds")
    like = (counts.where("header_check = 'match'").join(names, "family")
            .groupBy("family", F.element_at("expected", F.col("col_pos")).alias("name"), "code", "kind").agg(F.sum("n").alias("n")))
    like = materialized(like, "kinds-by-name")
    total = lambda n, *keys: like.groupBy("family", "name", *keys).agg(F.sum("n").alias(n))

    seen = counts.where("header_check = 'renamed'").select("source_file", "col_pos", "code", "kind", F.col("n").alias("times"))
    fit = (left.join(seen, ["source_file", "col_pos"], "left")
           .join(like, ["family", "name", "code", "kind"], "left").join(total("n_code", "code"), ["family", "name", "code"], "left")
           .join(total("n_kind", "kind"), ["family", "name", "kind"], "left").join(total("n_all"), ["family", "name"], "left"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    anywhere = (number("n_kind") + UNSEEN) / (number("n_all") + UNSEEN * KINDS)
    here = (number("n") + BACKOFF * anywhere) / (number("n_code") + BACKOFF)
    # Among equally likely names, as in a file without values, the one by position wins.
    by_position = F.when(F.col("name") == F.col("position_name"), 1e-6).otherwise(0.0)
    scores = fit.groupBy("source_file", "col_pos", "name").agg((F.sum(number("times") * F.ln(here)) + F.max(by_position)).alias("score"))
    shared = scores.groupBy("source_file").applyInPandas(_share, "source_file STRING, col_pos INT, fitting STRING")
    best = F.when(F.col("known"), F.col("header_name")).otherwise(F.col("fitting"))
    return (columns.join(shared, ["source_file", "col_pos"], "left")
            .select("source_file", "col_pos", "header_name", "position_name", best.alias("best_name"), (best != F.col("position_name")).alias("misplaced")))


def find_misplaced_columns(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Columns of renamed files, with the registry name whose data each holds and whether repair by position gives another."""
    t = Tables(spark, tables_dir)
    return misplaced_columns(Ingest(t.objects, t.lines, t.registry, lambda: resolve_run_ts(t, None), prefix))

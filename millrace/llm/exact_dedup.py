"""Exact de-duplication by chunk recipes.

A text is cut where its own content says so, at sentence ends, so equal
passages give equal chunks wherever they stand.  A chunk's identifier is a
128-bit hash that is verified: all chunks under one identifier are compared
byte by byte, once per distinct chunk.  A text's recipe is the ordered list of
its identifiers, about a fiftieth of its length, and texts are equal when their
recipes are.  Long documents themselves are never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import SPACE_CLASS, hash_pair, stored

# A chunk runs from 256 characters to the next sentence end, and to 4096 where none comes.
CHUNK = r"(?s).{256,4096}?(?<=[.!?;:] )|.{1,4096}"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+", " ")


def chunks(text: Column) -> Column:
    """Content-defined chunks of a text, which joined give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column) -> Column:
    a, b = hash_pair(chunk)
    return F.struct(a.alias("a"), b.alias("b"))


def ambiguous_identifiers(texts: DataFrame) -> DataFrame:
    """Identifiers (a, b) that stand for two different chunks of column ``norm``; none in practice."""
    each = texts.select(F.explode(chunks(F.col("norm"))).alias("chunk"))
    a, b = hash_pair(F.col("chunk"))
    return (each.groupBy(a.alias("a"), b.alias("b"))
            .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
            .where("least <> most").select("a", "b"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find documents whose texts are equal but for white space.

    Returns one row per row of ``docs``: the id, keep_id (smallest id of the
    equal texts), group_size (rows with that text), kept (whether this row stays)
    and text_sha256 of the normalised text.

    Exactly one row of a group stays, also where several rows carry the smallest
    id.  A null id comes after all others.  Null texts equal empty ones.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    norm = docs.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("norm"))
    recipes = stored(norm.select("id", F.sha2("norm", 256).alias("text_sha256"),
                                 F.transform(chunks(F.col("norm")), _identifier).alias("recipe")), "recipes")
    told = recipes.withColumn("also", F.lit(""))
    ambiguous = stored(ambiguous_identifiers(norm), "ambiguous-chunks")
    if not ambiguous.isEmpty():
        # Recipes that hold an ambiguous identifier are told apart by the text's digest as well.
        unsafe = (recipes.select("recipe", F.explode("recipe").alias("c")).select("recipe", "c.a", "c.b")
                  .join(ambiguous, ["a", "b"], "left_semi").select("recipe").distinct().withColumn("unsafe", F.lit(True)))
        told = (recipes.join(unsafe, "recipe", "left")
                .withColumn("also", F.when(F.col("unsafe"), F.col("text_sha256")).otherwise("")))
    rows = told.groupBy("recipe", "also", "id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    # Written first, so that adaptive execution can split a join partition with very many copies.
    groups = stored(rows.groupBy("recipe", "also")
                    .agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size")), "recipe-groups")
    one = (F.col("id").eqNullSafe(F.col("keep_id"))) & (F.col("copy") == 1)
    return (rows.join(groups, ["recipe", "also"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.col("id").alias(doc_id), "keep_id", "group_size", one.alias("kept"), "text_sha256"))

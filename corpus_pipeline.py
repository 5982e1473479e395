"""Turn a table of documents into tokenized training data, stage by stage.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; all but
the last keep the columns of ``docs``.  ``run`` applies them to the documents of a
folder and writes each stage's result, so that a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, language_id, line_dedup, mixing, simhash
from millrace.llm.common import read_table, stored


def packed(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, so that none clashes with those an operator adds."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def unpacked(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` from packed rows, some with new values."""
    return rows.select(*[(new[c] if c in new else F.col(c) if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found; ``lang`` becomes the language found.

    If no document has a language to learn from, all with a letter stay as they are.
    """
    model = language_id.learn(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(packed(docs), model).where("lang_pred <> 'und'")
    return unpacked(found, docs, lang=F.col("lang_pred"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more share; ``n_chars`` follows the text."""
    return unpacked(line_dedup.drop_common_lines(packed(docs)), docs, n_chars=F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources come near their target weights; some are there twice."""
    _, _, mix = mixing.mix_sources(docs)
    return mixing.shuffled(mix)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), file)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", F.col("decoded").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

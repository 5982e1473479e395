"""The operators applied to the tables of a folder.

Each function takes the session and the folder and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import alignment, bpe, chat, exact_dedup, language_id, line_dedup, main_text, mixing, simhash, url_filter, warc
from millrace.llm.common import read_table


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all logged conversations that no longer one includes."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's text without the lines that ten documents or more share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record as read back from WARC archives of all pages."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = language_id.learn(docs.where("not held_out").select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources by weight takes of each document."""
    return mixing.taken_words(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the text they decode to.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    Both files, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, lie in ``tokenizer_dir``,
    by default the folder TOKENIZER_DIR names.
    """
    root = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(root, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.alignment_statistics(read_table(spark, folder, "documents"), *files)

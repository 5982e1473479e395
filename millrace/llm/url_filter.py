"""URL filter: rules first, then a comparison of two character models.

Rules for hosts and paths judge the URLs they fit.  These URLs train two Markov
models over characters, one of accepted and one of rejected URLs.  The order is
variable: counts of longer contexts are smoothed with the estimate of the next
shorter one and so weigh as much as they have evidence.  Any other URL is blocked
when the rejected model explains it better by more, per character, than a margin
that is calibrated on URLs kept out of training.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.llm.common import lower_ascii, stored

ORDER = 5            # longest context in bytes
SMOOTHING = 2.0      # weight of the shorter context's estimate, in observations
FOLDS = 5            # one fold calibrates the margin
BLOCK_BITS = 10      # 1024 URLs are scored at a time
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL, both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matched_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text and verdict; both null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for say, on, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(below)
        text, verdict = F.when(fits, on + below).otherwise(text), F.when(fits, say).otherwise(verdict)
    return text, verdict


def _grams(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the ORDER bytes before it as one number, and how many of them each URL has."""
    padded = [b"\0" * ORDER + u.encode() + b"\n" for u in urls]
    sizes = np.array([len(u) for u in padded])
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
    grams = data.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= data[:-k] << 8 * k
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return grams[place >= ORDER], sizes - ORDER


def _count(batches):
    for batch in batches:
        for block, rows in batch.groupby("block"):
            grams, lengths = _grams(rows["url"])
            found, at = np.unique(grams, return_inverse=True)
            n = {c: np.bincount(at, np.repeat(rows[c], lengths)).astype(np.int64) for c in ("n0", "n1")}
            yield pd.DataFrame({"block": block, "gram": found, **n})


def gains(counts: DataFrame) -> DataFrame:
    """How much better the rejected model explains each n-gram's last character, in nats.

    ``counts`` has n-grams (gram) with how often they are in accepted (n0) and in
    rejected URLs (n1).  Counts of shorter n-grams are their sums, so every n-gram is
    counted by itself.  At most 256 characters follow a context or stand before one,
    which bounds the groups here.
    """
    ending = lambda k: F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), ending(k).alias("gram")) for k in range(ORDER + 1))))
    context = Window.partitionBy("k", F.shiftright("gram", 8))
    known = stored(counts.select(each.alias("of"), "n0", "n1").groupBy("of.k", "of.gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
                   .withColumns({"all0": F.sum("n0").over(context), "all1": F.sum("n1").over(context)}), "url-n-grams")
    smoothed = lambda i: ((F.col(f"n{i}") + SMOOTHING * F.col(f"q{i}")) / (F.col(f"all{i}") + SMOOTHING)).alias(f"p{i}")
    for k in range(ORDER + 1):
        level = known.where(F.col("k") == k)
        if k:
            shorter = chances.select(F.col("gram").alias("end"), F.col("p0").alias("q0"), F.col("p1").alias("q1"))
            level = level.withColumn("end", ending(k - 1)).join(shorter, "end")
        else:
            level = level.withColumns({"q0": F.lit(1 / 256), "q1": F.lit(1 / 256)})
        chances = level.select("gram", smoothed(0), smoothed(1))
    return chances.select("gram", (F.log("p1") - F.log("p0")).alias("gain"))


def _score_block(rows: pa.Table, known: pa.Table) -> pa.Table:
    urls, score = rows["url"].to_pylist(), np.zeros(len(rows))
    full = [i for i, u in enumerate(urls) if u]
    if full:
        grams, lengths = _grams([urls[i] for i in full])
        gram, gain = known["gram"].to_numpy(), known["gain"].to_numpy()
        order = np.argsort(gram)
        each = gain[order[np.searchsorted(gram, grams, sorter=order)]]
        score[full] = np.add.reduceat(each, np.cumsum(lengths) - lengths) / lengths
    return rows.append_column("score", pa.array(score))


def scored(rows: DataFrame) -> DataFrame:
    """The rows (url, verdict and others) with ``score``, learned from all that have a verdict.

    It says how much better the rejected model explains the URL, in nats per character;
    0 for a null or empty one.  ``trains`` is false for the URLs kept out of training.
    URLs are scored in blocks, and each block gets the n-grams that it holds.
    """
    rows = stored(rows.withColumns({"trains": F.pmod(F.xxhash64("url"), F.lit(FOLDS)) > 0,
                                    "block": F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)}), "urls")
    learns = lambda verdict: F.coalesce((F.col("verdict") == verdict) & F.col("trains"), F.lit(False)).cast("int")
    counts = stored(rows.where("url <> ''").select("block", "url", learns("allow").alias("n0"), learns("block").alias("n1"))
                    .mapInPandas(_count, "block LONG, gram LONG, n0 LONG, n1 LONG"), "url-blocks")
    known = counts.select("block", "gram").distinct().join(gains(counts), "gram")
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return stored(rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, schema), "url-scores")


def calibrated_margin(rows: DataFrame) -> float:
    """The score that best tells rejected from accepted URLs (score, verdict); infinite without both kinds."""
    spread = (rows.groupBy((F.col("verdict") == "block").cast("int").alias("blocked"), F.round("score", 2).alias("score"))
              .agg(F.count(F.lit(1)).alias("n")).toPandas().pivot_table(index="score", columns="blocked", values="n", fill_value=0))
    if set(spread.columns) != {0, 1}:
        return float("inf")
    share = spread.sort_index().cumsum() / spread.sum()
    return float((share[0] - share[1]).idxmax()) + 0.005


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the one that decides, else null), verdict
    (allow or block) and score, the models' comparison.

    A null or empty url fits no rule and is allowed, as nothing speaks against it.
    One without ``://`` is left to the models.  Each row is judged, repeated or not.
    Other columns are ignored.  An empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict})
    rows = scored(rows)
    margin = calibrated_margin(rows.where("verdict is not null and not trains"))
    by_model = F.when(F.col("score") > margin, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")

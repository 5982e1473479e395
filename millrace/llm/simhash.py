"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of
its word shingles.  To find fingerprints that differ in at most three bits without
comparing all pairs, each is cut into three segments of 21 or 22 bits, padded to
the 23 bits of the binary Golay code.  That code is perfect: each word lies within
three bits of exactly one codeword, whose index is the word's *own* key.  The
indices reached after flipping any one bit, six at most, are its *near* keys.  Of
two words that differ in one bit, the near keys of one hold the own key of the
other, in either direction.

Three wrong bits fall on three segments in one of two ways: at most one on each,
or at least two on one segment and at most one on the two others together, one of
which is then equal.  For both cases segment keys are combined to keys of about 34
bits.  Equal keys propose a pair, and counting its differing bits decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from millrace.llm.common import SPACE_CLASS, hash_pair, lower_ascii, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_WORD = re.compile(f"[^{SPACE_CLASS}]+".encode())
# Segments of the fingerprint: first bit and number of bits.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; zero for a text without words."""
    data = _WORD.findall((text or "").encode())
    if not data:
        return 0
    line, ends = b" ".join(data), np.cumsum([len(w) + 1 for w in data]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[words - 1:].tolist() or [len(line)]
    counts, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, 1 << 16):  # bounded memory for very long texts
        part = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def simhash(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word, and the error of each remainder."""
    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GENERATOR << (bit - 11)
        return x
    single = [remainder(1 << i) for i in range(23)]
    table = lambda bits: np.array([np.bitwise_xor.reduce([0, *(s for i, s in enumerate(bits) if x >> i & 1)])
                                   for x in range(1 << len(bits))], np.int64)
    error = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            error[np.bitwise_xor.reduce([single[i] for i in places])] = sum(1 << i for i in places)
    return table(single[:12]), table(single[12:]), error


def own_key(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    low, high, error = _golay()
    return (words ^ error[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def near_keys(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct own keys of each word and of the words one bit away: places in ``words``, keys."""
    flips = np.array([0, *(1 << i for i in range(bits))])
    keys = own_key(words[:, None] ^ flips)
    pairs = np.unique(np.arange(len(words))[:, None] << 12 | keys)
    return pairs >> 12, pairs & 0xFFF


def bucket_keys(prints: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Bucket keys to look under and to be found under, each as (places in ``prints``, keys).

    Of any two fingerprints up to three bits apart, each looks under a key that the
    other is found under.
    """
    bits = prints.view(np.uint64)
    seg = [(bits >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    own = [own_key(s) for s in seg]
    near = [near_keys(s, n) for s, (_, n) in zip(seg, SEGMENTS)]
    every = np.arange(len(prints))
    look, found = [], []
    # At most one wrong bit in each segment: near keys of the first two and own key of the
    # third meet own keys of the first two and near keys of the third.
    by = pd.merge(pd.DataFrame({"i": near[0][0], "a": near[0][1]}), pd.DataFrame({"i": near[1][0], "b": near[1][1]}), on="i")
    i = by["i"].to_numpy()
    look.append((i, by["a"].to_numpy() << 24 | by["b"].to_numpy() << 12 | own[2][i]))
    i, c = near[2]
    found.append((i, own[0][i] << 24 | own[1][i] << 12 | c))
    # Otherwise one segment is equal and another has at most one wrong bit.
    for case, (same, other) in enumerate(((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)), 1):
        i, c = near[other]
        look.append((i, case << 36 | seg[same][i] << 12 | c))
        found.append((every, case << 36 | seg[same] << 12 | own[other]))
    join = lambda parts: tuple(np.concatenate(x) for x in zip(*parts))
    return join(look), join(found)


def _keyed(role: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["print"].to_numpy(np.int64)
            for at in range(0, len(prints), 4096):
                part = np.ascontiguousarray(prints[at:at + 4096])
                i, keys = bucket_keys(part)[role]
                yield pd.DataFrame({"key": keys, "print": part[i]})
    return run


def links(prints: DataFrame) -> DataFrame:
    """Pairs (u, v), u < v, of distinct fingerprints (column ``print``) up to MAX_BITS bits apart."""
    look = prints.mapInPandas(_keyed(0), "key LONG, print LONG").withColumnRenamed("print", "u")
    found = prints.mapInPandas(_keyed(1), "key LONG, print LONG").withColumnRenamed("print", "v")
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS
    return look.join(found, (look["key"] == found["key"]) & (F.col("u") < F.col("v")) & close).select("u", "v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (u, v): each node with a label its component shares.

    In each round every node is merged into the neighbour, or itself, that comes first
    in a random order of the round.  A constant share of nodes goes each time,
    however long the chains or large the hubs, until no edge is left.
    """
    names, rounds = None, 0
    edges = stored(edges, "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        rank = lambda c: F.xxhash64(F.lit(rounds), c)
        first = both.groupBy("u").agg(F.min(F.struct(rank("v").alias("r"), F.col("v").alias("v"))).alias("m"))
        own = F.struct(rank("u").alias("r"), F.col("u").alias("v"))
        into = stored(first.select("u", F.least("m", own)["v"].alias("to")), "merges")
        of_v = into.select(F.col("u").alias("v"), F.col("to").alias("to_v"))
        names = into.select(F.col("u").alias("node"), F.col("to").alias("label")) if names is None else (
            names.join(into, names["label"] == into["u"], "left")
            .select("node", F.coalesce("to", "label").alias("label")))
        names = stored(names, "labels")
        edges = stored(edges.join(into, "u").join(of_v, "v").where("to <> to_v")
                       .select(F.least("to", "to_v").alias("u"), F.greatest("to", "to_v").alias("v")).distinct(), "links")
        rounds += 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")) if names is None else names


def _grouped(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Each row's id, text hashes (t1, t2) and fingerprint; each fingerprint's group and first document."""
    t1, t2 = hash_pair(F.col(text))
    rows = stored(docs.select(F.col(doc_id).alias("id"), t1.alias("t1"), t2.alias("t2"),
                              simhash(lower_ascii(F.col(text))).alias("print")), "simhash")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "t1", "t2")).alias("first")
    distinct = stored(rows.groupBy("print").agg(first), "distinct-prints")
    labels = components(links(distinct.select("print")))
    named = (distinct.join(labels, distinct["print"] == labels["node"], "left")
             .select("print", "first", F.coalesce("label", "print").alias("label")))
    of_label = named.groupBy("label").agg(F.min("first").alias("keep"))
    return rows, stored(named.join(of_label, "label").select(F.col("print").alias("p"), "label", "keep"), "groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three bits.

    Returns one row per row of ``docs``: the id, fingerprint (16 hex digits) and
    component_id, the smallest id in the group.

    Texts without words, null ones included, have fingerprint zero and are grouped
    like any other; a text shorter than a shingle counts as one.  A null id names a
    group only if no row of it has another.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    rows, groups = _grouped(docs, doc_id, text)
    return (rows.join(groups, F.col("print") == F.col("p"))
            .select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("keep.id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group, that of smallest id.

    Of rows that repeat each other in id and text, one stays.
    """
    _, groups = _grouped(docs, doc_id, text)
    first = stored(groups.select("keep.*").distinct(), "kept-documents").select(
        F.col("id").alias("keep_id"), F.col("t1").alias("k1"), F.col("t2").alias("k2"))
    t1, t2 = hash_pair(F.col(text))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), t1.alias("t1"), t2.alias("t2"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("t1") == F.col("k1")) & (F.col("t2") == F.col("k2")))
    copies = Window.partitionBy("id", "t1", "t2").orderBy("t1")
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")

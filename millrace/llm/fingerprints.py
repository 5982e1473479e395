"""Document fingerprints that stay alike when part of a text changes.

A rolling hash over the last few bytes cuts the text wherever it takes a certain
value, so cuts depend on the text around them only.  Each piece adds one letter,
its checksum, to the signature: an edit changes a few letters and leaves the rest.
How often cuts come is set by the block size, which grows with the text and is
halved while a repetitive text gets too few.  A fingerprint holds signatures for
all block sizes up to twice the one for its length, so that texts up to twice as
long, and repetitive ones with their edited versions, can be compared, by the edit
distance of their signatures.
"""

from __future__ import annotations

import string
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WINDOW = 7           # bytes that decide on a cut
LEAST_BLOCK = 3
PIECES = 64          # letters of a signature; the last one covers all that is left of the text
ENOUGH = PIECES // 2  # letters below which the block size is halved
LETTERS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_STRIPE = 1 << 22    # bytes hashed at a time


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the WINDOW bytes that end at each place; before the text stand zeros."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32)])
    value = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        value = value * np.uint32(0x01000193) + padded[i:i + len(data)]
    return (value ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(4)


def _cuts(data: bytes, blocks: list[int]) -> list[np.ndarray]:
    """Ends of the first pieces for each block size; the sizes double, and each one's ends are among those before."""
    raw, found = np.frombuffer(data, np.uint8), [np.zeros(0, np.int64) for _ in blocks]
    for at in range(0, len(raw), _STRIPE):
        before = min(at, WINDOW - 1)
        value = _rolling(raw[at - before:at + _STRIPE])[before:]
        ends = np.arange(at + 1, at + 1 + len(value))
        for i, block in enumerate(blocks):
            cut = np.flatnonzero(value % np.uint32(block) == block - 1)
            value, ends = value[cut], ends[cut]
            found[i] = np.concatenate([found[i], ends[:PIECES - 1 - len(found[i])]])
    return found


def _signature(data: bytes, cuts: np.ndarray) -> str:
    ends = [*cuts.tolist(), len(data)]
    return "".join(LETTERS[zlib.crc32(data[a:b]) & 63] for a, b in zip([0, *ends], ends) if a < b)


def fingerprint(text: str | None) -> str:
    """Block size and the signatures for LEAST_BLOCK, its double and so on, joined by colons."""
    data, blocks = (text or "").encode(), [LEAST_BLOCK, 2 * LEAST_BLOCK]
    while blocks[-2] * PIECES < len(data):
        blocks.append(2 * blocks[-1])
    signatures = [_signature(data, cuts) for cuts in _cuts(data, blocks)]
    own = len(blocks) - 2
    while own and len(signatures[own]) < ENOUGH:
        own -= 1
    return ":".join([str(blocks[own]), *signatures])


@lru_cache(4)
def _remembered(text: str | None) -> str:
    """Fingerprint of a text that may come again at once, as where each row has the next one's text."""
    return fingerprint(text)


@F.arrow_udf(StringType())
def document_fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each whole text.  A null text counts as empty; equal texts get equal fingerprints."""
    return pa.array((_remembered(t.as_py()) for t in texts), pa.string())


@F.arrow_udf(ArrayType(StringType()))
def _fingerprints(*columns: pa.Array) -> pa.Array:
    return pa.array(([_remembered(t.as_py()) for t in row] for row in zip(*columns)), pa.list_(pa.string()))


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The rows of ``docs`` with fingerprints of several text columns, all made in one pass.

    ``columns`` names the new column of each text column.  The texts themselves are left
    out, so that no later step moves them.  Columns that have a new one's name are replaced.
    """
    own = [c for c in docs.columns if c not in columns and c not in columns.values()]
    rows = docs.select(F.struct(*own).alias("row"), _fingerprints(*columns).alias("made"))
    return rows.select("row.*", *[F.get("made", F.lit(i)).alias(c) for i, c in enumerate(columns.values())])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    One less the edit distance of the signatures for the same block size, as a share of
    the longer one; 0 where the texts' lengths call for block sizes further apart than a
    factor of two.  Of the block sizes up to the larger of the two, the largest counts at
    which both signatures have a quarter of their letters, else the least.  More than three
    equal letters in a row count as three.

    Where that leaves less than half of a signature, the text repeats itself, and a few of
    its places make most of the letters.  Then the two next smaller block sizes are tried as
    well and the best result counts.

    Unrelated texts get about 0.1, as letters agree by chance.  Null if either is.
    """
    part_a, part_b = F.split(a, ":"), F.split(b, ":")
    larger = F.greatest(F.get(part_a, F.lit(0)).cast("long"), F.get(part_b, F.lit(0)).cast("long"))
    # Pairs of signatures for the same block size, the least one first.
    upto = F.round(F.log2(larger / LEAST_BLOCK)).cast("int") + 1
    shared = F.least(F.size(part_a) - 1, F.size(part_b) - 1, upto)
    pairs = F.arrays_zip(F.slice(part_a, 2, shared).alias("x"), F.slice(part_b, 2, shared).alias("y"))
    usable = F.filter(pairs, lambda p, i: (i == 0) | (F.least(F.length(p["x"]), F.length(p["y"])) >= PIECES // 4))
    short = lambda s: F.regexp_replace(s, r"(.)\1{3,}", "$1$1$1")
    tried = F.transform(F.slice(F.reverse(usable), 1, 3), lambda p: F.struct(short(p["x"]).alias("x"), short(p["y"]).alias("y")))
    alike = F.transform(tried, lambda p: 1 - F.levenshtein(p["x"], p["y"]) / F.greatest(F.length(p["x"]), F.length(p["y"]), F.lit(1)))
    first = F.get(tried, F.lit(0))
    repeats = F.least(F.length(first["x"]), F.length(first["y"])) < ENOUGH
    return (F.when(a == b, 1.0).when(F.abs(F.size(part_a) - F.size(part_b)) <= 1, F.when(repeats, F.array_max(alike)).otherwise(F.get(alike, F.lit(0))))
            .when(a.isNotNull() & b.isNotNull(), 0.0))

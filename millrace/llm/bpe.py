"""Byte-level BPE encoding and decoding: speculate, verify, repair.

Merging pairs in order of rank is slow.  Taking the longest known token at every
step is fast and mostly gives the same result.  Whether it does can be told from
neighbours alone: a token sequence is the right one exactly if no merge across any
boundary between two tokens would have come before the merges that made them.
This is tested for all adjacent pairs of a batch at once, and only words that fail
are merged exactly.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level tokenizers cut text into words: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^%s\p{L}\p{N}]+|[%s]+(?![^%s])|[%s]+" % ((SPACE,) * 4))
ID_BITS, ID_MASK = 24, (1 << 24) - 1
NEVER = 1 << 60
LONG_WORD = 64       # bytes from which a word is merged on its own
CACHED = 200_000     # words whose tokens a worker remembers
BLOCK = 1 << 17      # words encoded at a time
ROWS = 500           # documents handed back at a time


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(2)
def token_bytes(file: str) -> dict[int, bytes]:
    """The bytes that each token id of a tokenizer file stands for; special tokens stand for their names."""
    spec, letters = json.loads(file), byte_letters()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special} | special


def decode_ids(ids: bytes, file: str) -> str:
    """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(token_bytes(file).__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, file: str):
        spec, letters = json.loads(file), byte_letters()
        model, self.bytes = spec["model"], token_bytes(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.single = [model["vocab"][c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(model["vocab"][a], model["vocab"][b], model["vocab"][a + b]) for a, b in pairs]
        # Each pair's rank and, in the low bits, the token it makes.
        self.ranks = {(a, b): rank << ID_BITS | whole for rank, (a, b, whole) in reversed([*enumerate(merges)])}
        size = max(self.bytes) + 1
        self.made, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        for (a, b), merge in self.ranks.items():
            whole = merge & ID_MASK
            self.made[whole], self.left[whole], self.right[whole] = merge >> ID_BITS, a, b
        order = sorted((a << 32 | b, merge) for (a, b), merge in self.ranks.items())
        self.pair_codes, self.pair_merges = (np.array(x, np.int64) for x in zip(*order))
        # Tokens that merging really gives for their own bytes.
        self.finder = ahocorasick.Automaton()
        for i, token in self.bytes.items():
            if i not in self.special.values() and self.merge(token) == [i]:
                self.finder.add_word(token.decode("latin-1"), i)
        self.finder.make_automaton()
        self.tokens: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Exact BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.single[b] for b in data]
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap = [(self.ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = self.ranks[pair] & ID_MASK, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [x for x in ids if x >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Exact BPE of many short words side by side: each round makes one merge in every word."""
        ids = np.array(self.single)[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        out: list[list[int]] = [[] for _ in words]
        merge = np.where(np.append(word[1:] == word[:-1], False), self._merges(ids, np.roll(ids, -1)), NEVER)
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(merge, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            for i in np.flatnonzero(least == NEVER):
                out[word[starts[i]]] = ids[starts[i]:starts[i] + sizes[i]].tolist()
            hit = np.flatnonzero((merge == np.repeat(least, sizes)) & (merge < NEVER))
            at = hit[np.diff(word[hit], prepend=-1) != 0]
            ids[at] = merge[at] & ID_MASK
            keep = np.repeat(least < NEVER, sizes)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, word, merge = ids[keep], word[keep], merge[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(ids) - 1)
                merge[i] = np.where((word[i] == word[j]) & (i < j), self._merges(ids[i], ids[j]), NEVER)
        return out

    def _merges(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank and result of merging each pair, NEVER where no merge joins it."""
        code = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == code, self.pair_merges[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a boundary between tokens ``a`` and ``b``, for all pairs at once.

        Goes back in time from the finished tokens.  At each stage two pieces touch at the
        boundary, until the merge that takes one of them up.  A merge of the two that comes
        first crosses the boundary; of equal merges the left one comes first.
        """
        good, rest = np.ones(len(a), bool), np.arange(len(a))
        a_until, b_until = np.full((2, len(a)), (NEVER >> ID_BITS) - 1)
        while len(rest):
            rank = self._merges(a, b) >> ID_BITS
            bad = (rank < a_until) & (rank <= b_until)
            good[rest[bad]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~bad & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            a_until, b_until = np.where(undo_a, made_a, a_until)[on], np.where(undo_a, b_until, made_b)[on]
            a, b, rest = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on], rest[on]
        return good

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens are words of their own."""
        if not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts = enumerate(self.split_special.split(text))
        return [w for i, part in parts for w in ([part] if i % 2 else WORDS.findall(part))]

    def learn(self, words: list[str]) -> None:
        """Work out the tokens of distinct words that are not remembered."""
        data = [w.encode() for w in words]
        # The longest known token at each step.
        guess = [[self.special[w]] if w in self.special else [i for _, i in self.finder.iter_long(d.decode("latin-1"))]
                 for w, d in zip(words, data)]
        flat = np.fromiter(chain.from_iterable(guess), np.int64)
        word = np.repeat(np.arange(len(guess)), [len(g) for g in guess])
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        wrong = np.unique(word[inside[~good[which]]]).tolist()
        short = [i for i in wrong if len(data[i]) < LONG_WORD]
        for i, ids in zip(short, self.merge_all([data[i] for i in short])):
            guess[i] = ids
        for i in wrong:
            if len(data[i]) >= LONG_WORD:
                guess[i] = self.merge(data[i])
        ids, end = np.fromiter(chain.from_iterable(guess), "<u4").tobytes(), 0
        for w, g in zip(words, guess):
            start, end = end, end + 4 * len(g)
            self.tokens[w] = ids[start:end]

    def encode_block(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """Packed token ids of words one after the other, and the place where each word's ids end."""
        if len(self.tokens) > CACHED:
            self.tokens.clear()
        self.learn([w for w in dict.fromkeys(words) if w not in self.tokens])
        ids = [*map(self.tokens.__getitem__, words)]
        return b"".join(ids), np.cumsum([0, *map(len, ids)])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        out, block, counts = [], [], []

        def flush():
            ids, ends = self.encode_block(block)
            at = 0
            for owner, count in counts:
                out[owner] += ids[ends[at]:ends[at + count]]
                at += count
            block.clear()
            counts.clear()

        for i, text in enumerate(texts):
            out.append(b"")
            words = self.split(text)
            for at in range(0, len(words), BLOCK):
                part = words[at:at + BLOCK]
                block += part
                counts.append((i, len(part)))
                if len(block) >= BLOCK:
                    flush()
        if block:
            flush()
        return out


@lru_cache(2)
def vocabulary(file: str) -> Vocabulary:
    return Vocabulary(file)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Encode each text and decode it again.

    Returns the rows of ``docs`` with ``token_ids`` (packed little-endian unsigned 32-bit
    integers), ``n_tokens`` and ``decoded``, the text the ids stand for.

    A null or empty text has no tokens and decodes to an empty text.  Special tokens
    written in a text become their ids.  Input columns with these names are replaced.
    An empty table stays empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:  # under 2 MB
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("ids BINARY, text STRING")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                ids = vocabulary(sent.value).encode(t.as_py() or "" for t in batch.slice(at, ROWS))
                texts = [decode_ids(i, sent.value) for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["ids", "text"])

    own = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "decoded")]
    coded = docs.select(*own, code(F.col(text)).alias("_coded"))
    return coded.select(*own, F.col("_coded.ids").alias("token_ids"),
                        (F.octet_length("_coded.ids") / 4).cast("long").alias("n_tokens"), F.col("_coded.text").alias("decoded"))

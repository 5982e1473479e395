"""How the tokens of two tokenizers line up, document by document and over a corpus.

Both tokenizers cut the same bytes, in different places.  Wherever a token that starts
with a space begins in both, the text falls into windows, mostly single words, whose
tokens line up by themselves.  The same windows come again and again, so each one is
aligned once and remembered by its token ids.

For corpus-wide counts, documents are dealt to blocks of bounded size.  Each block asks
for the counts of the pairs it holds, once a pair, so no task and no broadcast ever
needs the whole table of pairs.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import SPACE, WORDS, token_bytes, vocabulary
from millrace.llm.common import stored

BATCH_BYTES = 1 << 20    # text aligned at a time
BLOCK_BYTES = 1 << 24    # text whose pairs are counted together
REMEMBERED = 6_000_000   # token ids of remembered windows
LONG_RUN = 100_000       # white space in a row at which the fast tokenizer's pattern search gives up
PAIR_BITS = 31           # a pair of ids in one number
B_MARK = 1 << 31         # tells ids by the second tokenizer from those by the first
_LONG_SPACE = regex.compile("[%s]{%d}" % (SPACE, LONG_RUN))


@dataclass
class Aligned:
    """Alignment of a few texts: arrays with one entry per text, and the links of all of them.

    ``windows`` are numbers of remembered windows, ``of`` the text that each belongs to.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    windows: np.ndarray
    of: np.ndarray


class Aligner:
    """A byte-level BPE tokenizer (A) beside a sentence-piece one (B)."""

    def __init__(self, bpe_file: str, piece_model: bytes):
        self.file, a_bytes, spec = bpe_file, token_bytes(bpe_file), json.loads(bpe_file)
        special = {t["id"] for t in spec["added_tokens"]}
        made = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("token ids do not follow the order of merges")
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, special_tokens={},
                                   mergeable_ranks={t: i for i, t in a_bytes.items() if i not in special})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.b.get_piece_size())
        b_bytes = {i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                   else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces}
        self.tables = []
        for tokens in (a_bytes, b_bytes):
            sizes, spaced = np.zeros(max(tokens) + 1, np.int64), np.zeros(max(tokens) + 1, bool)
            for i, t in tokens.items():
                sizes[i], spaced[i] = len(t), t[:1] == b" "
            self.tables.append((tokens, sizes, spaced))
        self.names = [*map(str, range(max(map(len, (sizes for _, sizes, _ in self.tables)))))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.wrong: set[int] = set()
        self.groups: list[str] = []
        self.n_groups, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def encode_a(self, text: str) -> np.ndarray:
        """Ids by A; strings that name special tokens are ordinary text."""
        if len(text) < LONG_RUN or not _LONG_SPACE.search(text):
            return self.a.encode_to_numpy(text, disallowed_special=())
        own = vocabulary(self.file)
        return np.array([i for w in WORDS.findall(text) for i in (own.merge(w.encode()) if w.isspace() else self.a.encode_ordinary(w))])

    def align(self, texts: list[str | None]) -> Aligned:
        """Tokens of the texts and the windows they make; none for a text that B's tokens do not give back."""
        if self.held > REMEMBERED:
            self.forget()
        of = np.array([i for i, t in enumerate(texts) if t], np.int64)
        a, b = [self.encode_a(" " + texts[i]) for i in of.tolist()], self.b.encode([texts[i] for i in of.tolist()], num_threads=1)
        counts = [np.array([*map(len, part)], np.int64) for part in (a, b)]
        ids = [np.concatenate([[], *a]).astype(np.int64), np.fromiter(chain.from_iterable(b), np.int64, counts[1].sum())]
        while True:
            ends = [np.cumsum(sizes[i]) for (_, sizes, _), i in zip(self.tables, ids)]
            length = [np.diff(e[np.cumsum(n) - 1], prepend=0) if len(n) else n for e, n in zip(ends, counts)]
            good = length[0] == length[1]
            if good.all():
                windows, owner = self.windows(ids, ends, counts)
                bad = [w in self.wrong for w in windows.tolist()] if self.wrong else []
                if not any(bad):
                    break
                good[owner[bad]] = False
            ids = [i[np.repeat(good, n)] for i, n in zip(ids, counts)]
            of, counts = of[good], [n[good] for n in counts]
        totals = np.zeros((2, len(texts)), np.int64)
        totals[:, of] = counts
        return Aligned(*totals, windows, of[owner])

    def windows(self, ids: list[np.ndarray], ends: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each window of texts that lie one after the other, and the place of its text.

        A window begins with a text, and where a token that starts with a space begins in both.
        """
        at = []
        for i, end, count, (_, sizes, spaced) in zip(ids, ends, counts, self.tables):
            may = spaced[i]
            may[np.cumsum(count) - count] = True
            at.append((np.flatnonzero(may), (end - sizes[i])[may]))
        (at_a, begin_a), (at_b, begin_b) = at
        shared = np.zeros(ends[0][-1] if len(ends[0]) else 0, bool)
        shared[begin_a] = True
        in_b = shared[begin_b]
        common, at_b = begin_b[in_b], at_b[in_b]
        at_a = at_a[np.searchsorted(begin_a, common)]
        # The ids of a window by A, then those by B, which are marked.
        n_a, n_b = np.diff(at_a, append=len(ids[0])), np.diff(at_b, append=len(ids[1]))
        both = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        both[np.arange(len(ids[0])) + np.repeat(at_b, n_a)] = ids[0]
        both[np.arange(len(ids[1])) + np.repeat(at_a + n_a, n_b)] = ids[1] | B_MARK
        packed, cuts = both.tobytes(), [*(4 * (at_a + at_b)).tolist(), 4 * len(both)]
        keys = [packed[i:j] for i, j in zip(cuts, cuts[1:])]
        found = [*map(self.known.get, keys)]
        if None in found:
            self.learn([*dict.fromkeys(k for k, f in zip(keys, found) if f is None)])
            found = [*map(self.known.__getitem__, keys)]
        return np.array(found, np.int64), np.searchsorted(np.cumsum(counts[0]), at_a, "right")

    def learn(self, keys: list[bytes]) -> None:
        """Line up the tokens of new windows, all at once, and remember their groups and links."""
        both = np.frombuffer(b"".join(keys), np.uint32).astype(np.int64)
        of = np.repeat(np.arange(len(keys)), [len(k) // 4 for k in keys])
        is_b = both >= B_MARK
        ids, window = (both[~is_b], both[is_b] - B_MARK), of[~is_b]
        ends = [np.cumsum(sizes[i]) for (_, sizes, _), i in zip(self.tables, ids)]
        data = [b"".join(map(tokens.__getitem__, i.tolist())) for (tokens, _, _), i in zip(self.tables, ids)]
        if data[0] != data[1]:   # B changed some letters
            stops = np.cumsum(np.bincount(window, self.tables[0][1][ids[0]], len(keys)).astype(np.int64)).tolist()
            self.wrong |= {len(self.groups) + w for w, (i, j) in enumerate(zip([0, *stops], stops)) if data[0][i:j] != data[1][i:j]}
        # Between two neighbouring token ends lies one link.
        places = np.union1d(*ends)
        a, b = (np.searchsorted(e, places) for e in ends)
        self.ends.frombytes((np.cumsum(np.bincount(window[a], minlength=len(keys))) + len(self.links)).tobytes())
        self.links.frombytes((ids[0][a] << PAIR_BITS | ids[1][b]).tobytes())
        # A group ends where tokens of both end.  Its ids by A come before those by B.
        shared = np.intersect1d(*ends, assume_unique=True)
        self.n_groups.frombytes(np.bincount(window[np.searchsorted(ends[0], shared)], minlength=len(keys)).tobytes())
        part = np.empty(len(both), np.int64)
        part[~is_b], part[is_b] = 2 * np.searchsorted(shared, ends[0]), 2 * np.searchsorted(shared, ends[1]) + 1
        order = np.argsort(part, kind="stable")
        part = part[order]
        mark = np.where(np.diff(part, prepend=-1) == 0, 1, np.where(part % 2, 2, 3))
        mark[np.flatnonzero(np.diff(of, prepend=-1))] = 0
        marks, stops = ("", ",", "|", ";"), np.cumsum(np.bincount(of)).tolist()
        words = [marks[m] + self.names[i] for m, i in zip(mark.tolist(), (both[order] & (B_MARK - 1)).tolist())]
        self.known.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys))))
        self.groups += ["".join(words[i:j]) for i, j in zip([0, *stops], stops)]
        self.held += len(words)

    def group_texts(self, found: Aligned) -> list[str]:
        """Each text's groups: ids by A, ``|``, ids by B; groups are set apart by ``;``."""
        ends = np.cumsum(np.bincount(found.of, minlength=len(found.n_a))).tolist()
        parts = [*map(self.groups.__getitem__, found.windows.tolist())]
        return [";".join(parts[i:j]) for i, j in zip([0, *ends], ends)]

    def linked_pairs(self, found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links of each distinct pair in each text, in this order."""
        ends, links = np.frombuffer(self.ends, np.int64), np.frombuffer(self.links, np.int64)
        first, sizes = ends[found.windows], ends[found.windows + 1] - ends[found.windows]
        where = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        pairs, number = np.unique(links[where], return_inverse=True)
        seen, times = np.unique(np.repeat(found.of, sizes) * max(len(pairs), 1) + number, return_counts=True)
        return seen // max(len(pairs), 1), pairs[seen % max(len(pairs), 1)], times


@lru_cache(1)
def _aligner(bpe_file: str, piece_model: bytes) -> Aligner:
    return Aligner(bpe_file, piece_model)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of (id, text) rows, for so much text at a time as memory allows."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset:][:len(batch) + 1]) if len(batch) else []
        part, start = np.cumsum(sizes) // BATCH_BYTES, 0
        for end in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]:
            if end > start:
                yield batch["id"][start:end], batch["text"][start:end].to_pylist()
            start = end


def _files(docs: DataFrame, bpe_file: str, piece_file: str):
    with open(bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:  # under 3 MB together
        return docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))


def align_documents(docs: DataFrame, bpe_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of token ids that cover the same bytes, for each text.

    Returns the id, ``n_a`` and ``n_b`` (tokens by the byte-level BPE file and by the
    sentence-piece file) and ``groups``, written like ``a1,a2|b1;a3|b2,b3``.

    The byte-level tokenizer gets the text with a space before it, which the other adds
    by itself.  A text that is null, empty or does not come back from its tokens has no
    tokens and no groups.  Other columns are ignored; each row stands for itself, also
    where ids repeat or are null.  An empty table gives an empty result.
    """
    sent = _files(docs, bpe_file, piece_file)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for ids, texts in _batches(batches):
            found = aligner.align(texts)
            yield pa.RecordBatch.from_arrays([ids, found.n_a, found.n_b, pa.array(aligner.group_texts(found), pa.string())],
                                             ["id", "n_a", "n_b", "groups"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a LONG, n_b LONG, groups STRING").withColumnRenamed("id", doc_id)


def _linked(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """Each document's alignment in numbers, its distinct pairs with their links, and its block."""
    sent = _files(docs, bpe_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = _aligner(*sent.value), TaskContext.get().partitionId() << 32, 0
        for ids, texts in _batches(batches):
            found, n = aligner.align(texts), len(texts)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligner.group_texts(found)]
            of, pairs, times = aligner.linked_pairs(found)
            ends = np.searchsorted(of, np.arange(n + 1)).astype(np.int32)
            total = lambda values: np.bincount(of, values, n).astype(np.int64)
            n_groups = np.bincount(found.of, np.frombuffer(aligner.n_groups, np.int64)[found.windows], n).astype(np.int64)
            columns = {"id": ids, "block": np.full(n, block), "n_a": found.n_a, "n_b": found.n_b, "n_groups": n_groups, "n_links": total(times),
                       "groups_sha256": pa.array(digests, pa.string()), "pairs": pa.ListArray.from_arrays(ends, pairs),
                       "times": pa.ListArray.from_arrays(ends, times.astype(np.int32))}
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], [*columns])
            held += sum(len(t or "") for t in texts)
            if held > BLOCK_BYTES:
                block, held = block + 1, 0
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, block LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups_sha256 STRING, "
                                "pairs ARRAY<LONG>, times ARRAY<INT>")


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """One block's documents with the counts of their pairs summed up."""
    counts = counts.sort_by("pair")
    flat = lambda name: docs[name].combine_chunks().flatten().to_numpy()
    at, times = np.searchsorted(counts["pair"].to_numpy(), flat("pairs")), flat("times").astype(np.int64)
    ends = np.cumsum([0, *docs["pairs"].combine_chunks().value_lengths().to_pylist()])
    out = docs.drop_columns(["pairs", "times", "block"])
    for name, values in (("n_best", counts["best"].to_numpy()), ("count_sum", counts["n"].to_numpy())):
        sums = np.concatenate([[0], np.cumsum(values[at] * times)])[ends]
        out = out.append_column(name, pa.array(np.diff(sums).astype(np.int64)))
    return out


def alignment_statistics(docs: DataFrame, bpe_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's tokens line up, and how common its pairs of tokens are in the corpus.

    A link is a pair of tokens, one of each tokenizer, that share a byte.  Its count is the
    number of documents in which its two ids are linked.  Returns the id, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of all pairs with
    the same id of the first tokenizer), ``count_sum`` (counts of all links together) and
    ``groups_sha256``, the digest of the groups that ``align_documents`` writes.

    Texts without tokens (see ``align_documents``) have zeros and an empty digest.
    """
    rows = stored(_linked(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), bpe_file, piece_file), "token-links")
    held = stored(rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n")), "token-pairs")
    totals = held.groupBy("pair").agg(F.sum("n").alias("n"))
    # A token id has at most as many partners as the other tokenizer has ids.
    same_a = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    totals = totals.withColumn("best", (F.col("n") == F.max("n").over(same_a)).cast("long"))
    asked = held.select("block", "pair").join(totals, "pair")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("block").cogroup(asked.groupBy("block"))
            .applyInArrow(_summed, f"id {kind}, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups_sha256 STRING, n_best LONG, count_sum LONG")
            .select(F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))

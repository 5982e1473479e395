"""Language identification that labels every word, with a conditional random field.

Each word gets a score per language from its affixes, its letter trigrams and, for
words common in the training sample, its own entry in a lexicon.  Learned
transitions say how readily a text changes language between words.  The
forward-backward algorithm turns both into the probability of each language at
each word, so a text that switches languages is labelled piece by piece.  The mean
over all words gives the document's language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.exact_dedup import chunks

WORD = regex.compile(r"\p{L}{1,24}")   # longer runs of letters are several words
WIDTH = 24
AFFIXES = (1, 2, 3, 4)
SLOTS = 1 << 18                        # hashed feature weights per language
STEPS = 64                             # words labelled as one sequence
LEXICON_COUNT = 5                      # times that a word is in the sample to enter the lexicon
BLOCK_WORDS = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(codes: np.ndarray, kind: int) -> np.ndarray:
    """Hash of letters along the last axis, apart for each kind of feature."""
    value = np.full(codes.shape[:-1], kind + 1, np.uint64)
    for i in range(codes.shape[-1]):
        value = (value ^ codes[..., i]) * _MIX
        value ^= value >> np.uint64(29)
    return value


def features(words: list[str], lexicon: np.ndarray) -> np.ndarray:
    """Slots of each word's features, 0 where there is none."""
    letters = np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    size = (letters > 0).sum(1)
    letters = letters[:, :max(int(size.max(initial=1)), max(AFFIXES))]
    slot = lambda h: (h >> np.uint64(46)).astype(np.int32) | 1
    out = []
    for n in AFFIXES:
        out.append(np.where(size >= n, slot(_hash(letters[:, :n], n)), 0))
        ending = np.maximum(size[:, None] - n, 0) + np.arange(n)
        out.append(np.where(size >= n, slot(_hash(np.take_along_axis(letters, ending, 1), 10 + n)), 0))
    for i in range(letters.shape[1] - 2):
        out.append(np.where(letters[:, i + 2] > 0, slot(_hash(letters[:, i:i + 3], 20)), 0))
    whole = word_hashes(letters)
    known = np.isin(whole, lexicon)
    return np.stack([*out, np.where(known, slot(whole * _MIX), 0)], 1)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of each whole word, whatever the width of the table it stands in."""
    value = np.zeros(len(letters), np.uint64)
    for i in range(letters.shape[1]):
        value = np.where(letters[:, i] > 0, ((value ^ letters[:, i]) * _MIX) ^ (value >> np.uint64(31)), value)
    return value


def numbered(words: list[str]) -> tuple[np.ndarray, list[str]]:
    """Each word's number, and the distinct words."""
    seen: dict[str, int] = defaultdict()
    seen.default_factory = seen.__len__
    return np.fromiter(map(seen.__getitem__, words), np.int64, len(words)), list(seen)


def forward_backward(score: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each step, and the expected number of each move.

    ``score`` is sequences x steps x labels, ``real`` marks the steps that hold a word.
    """
    emit = np.exp(score - score.max(-1, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
    for t in range(1, emit.shape[1]):
        a = ahead[:, t - 1] @ step * emit[:, t]
        ahead[:, t] = a / a.sum(-1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(emit.shape[1] - 2, -1, -1):
        after = emit[:, t + 1] * back[:, t + 1]
        b = after @ step.T
        both = np.einsum("ni,nj->nij", ahead[:, t], after) * step
        expected += (both / both.sum((1, 2), keepdims=True))[real[:, t + 1]].sum(0)
        back[:, t] = np.where(real[:, t + 1, None], b / b.sum(-1, keepdims=True), 1)
    p = ahead * back
    return p / p.sum(-1, keepdims=True), expected


@dataclass
class Model:
    """A trained labeller; at most SLOTS weights per language, whatever it learned from."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray

    def word_probabilities(self, words: list[str], lengths: list[int]) -> np.ndarray:
        """Probability of each language at each word of texts with the given numbers of words."""
        codes, distinct = numbered(words)
        score = np.zeros((len(distinct), len(self.languages)), np.float32)
        for column in features(distinct, self.lexicon).T:
            score += self.weights[column]
        lengths = np.array(lengths)
        rows = -(-lengths // STEPS)
        first = np.repeat((np.cumsum(rows) - rows) * STEPS - (np.cumsum(lengths) - lengths), lengths)
        place = first + np.arange(len(words))
        table = np.zeros((int(rows.sum()) * STEPS, len(self.languages)), np.float32)
        real = np.zeros(len(table), bool)
        table[place], real[place] = score[codes], True
        shape = (-1, STEPS, len(self.languages))
        return forward_backward(table.reshape(shape), self.moves, real.reshape(-1, STEPS))[0].reshape(-1, shape[2])[place]


def _sample(labelled: DataFrame, per_language: int, per_document: int, documents: int = 2000) -> pd.DataFrame:
    """Passages (passage, lang) of about so many distinct ``documents`` of each language.

    Every document gives its first passage, by hash, before any gives its second.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("h"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    upto = F.lit(None).cast("long")
    for r in counts:
        share = min(1.0, documents / max(r["n"], 1))
        upto = F.when(F.col("lang") == r["lang"], F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))).otherwise(upto)
    # Passages without a letter teach nothing and would use up the sample.
    useful = F.filter(F.array_distinct(chunks(F.col("text"))), lambda p: p.rlike(r"\p{L}"))
    hashed = F.array_sort(F.transform(useful, lambda p: F.struct(F.xxhash64(p).alias("hash"), p.alias("passage"))))
    passages = (rows.where(F.col("h") <= upto).select("lang", F.posexplode(F.slice(hashed, 1, per_document)).alias("turn", "of"))
                .groupBy("lang", "of.hash", "of.passage").agg(F.min("turn").alias("turn")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "hash", "passage"))
    return passages.withColumn("place", place).where(F.col("place") <= per_language).orderBy("hash", "passage", "lang").select("passage", "lang").toPandas()


def learn(labelled: DataFrame, rounds: int = 4, rate: float = 0.3, seed: int = 0,
          documents_per_language: int = 2000, passages_per_language: int = 4000, passages_per_document: int = 1000) -> Model:
    """Train on documents with a known language (text, lang), from a bounded sample of them.

    Each language has a sample of its own, of at most ``passages_per_language`` passages
    from about ``documents_per_language`` documents, so none is crowded out by others.
    A document gives at most ``passages_per_document`` of them, and more than one only
    where the language's other documents leave room.

    A third of the training sequences are joined from two languages, which teaches the
    model to switch.  Training maximises the likelihood of all labels by gradient steps.
    """
    sample, rng = _sample(labelled, passages_per_language, passages_per_document, documents_per_language), np.random.default_rng(seed)
    languages = sorted(set(sample["lang"]))
    split = [WORD.findall(p.lower()) for p in sample["passage"]]
    pieces = [(w[i:i + STEPS], languages.index(lang)) for w, lang in zip(split, sample["lang"]) for i in range(0, len(w), STEPS)]
    codes, distinct = numbered([w for words, _ in pieces for w in words])
    model = Model(languages, np.zeros((SLOTS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32), np.zeros(0, np.uint64))
    if not pieces:
        return model
    letters = np.array(distinct, f"<U{WIDTH}").view(np.uint32).reshape(len(distinct), WIDTH).astype(np.uint64)
    model.lexicon = np.sort(word_hashes(letters)[np.bincount(codes) >= LEXICON_COUNT])
    slots = features(distinct, model.lexicon)
    word, label = np.full((len(pieces), STEPS), -1), np.zeros((len(pieces), STEPS), np.int64)
    ends = np.cumsum([len(w) for w, _ in pieces])
    for i, (words, lang) in enumerate(pieces):
        word[i, :len(words)], label[i] = codes[ends[i] - len(words):ends[i]], lang
    seen_w, seen_m = np.full(model.weights.shape, 1e-3, np.float32), np.full(model.moves.shape, 1e-3, np.float32)
    for _ in range(rounds):
        order = rng.permutation(len(pieces))
        for part in np.array_split(order, max(1, len(pieces) // 256)):
            w, y = word[part].copy(), label[part].copy()
            mixed, other = np.arange(0, len(part), 3), rng.choice(order, -(-len(part) // 3))
            cut = rng.integers(8, 25)
            w[mixed, cut:], y[mixed, cut:] = word[other, :STEPS - cut], label[other, :STEPS - cut]
            # A passage shorter than the cut leaves a gap, which is closed by ending the sequence there.
            real = np.logical_and.accumulate(w >= 0, axis=1)
            used, at = np.unique(w[real], return_inverse=True)
            of_used = slots[used]
            score = np.zeros((*w.shape, len(languages)), np.float32)
            score[real] = model.weights[of_used].sum(1)[at]
            p, moved = forward_backward(score, model.moves, real)
            wrong = -p[real]
            wrong[np.arange(len(wrong)), y[real]] += 1
            both = real[:, 1:]
            true = np.zeros_like(moved)
            np.add.at(true, (y[:, :-1][both], y[:, 1:][both]), 1)
            slope = np.empty_like(model.weights)
            for k in range(len(languages)):
                each = np.bincount(at, wrong[:, k], len(used))
                slope[:, k] = np.bincount(of_used.ravel(), np.repeat(each, of_used.shape[1]), SLOTS)
            slope[0] = 0
            slope, turn = slope / len(part), (true - moved) / len(part)
            seen_w += slope ** 2
            seen_m += turn ** 2
            model.weights += rate * slope / np.sqrt(seen_w)
            model.moves += rate * turn / np.sqrt(seen_m)
    return model


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Words of the texts and how many each has, for so many texts at a time as memory allows."""
    words, lengths = [], []
    for text in texts:
        found = WORD.findall((text or "").lower())
        words += found
        lengths.append(len(found))
        if len(words) >= BLOCK_WORDS:
            yield words, lengths
            words, lengths = [], []
    if lengths:
        yield words, lengths


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score``, the language's mean probability over all words.

    A text that is null or has no letter is ``und`` with score 0; so is every text if the
    model was trained on nothing.  Input columns with these two names are replaced.
    An empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        known, names, scores = sent.value, [], []
        for words, lengths in _blocks(t.as_py() for t in texts):
            mean = np.zeros((len(lengths), max(len(known.languages), 1)))
            full = np.flatnonzero(lengths)
            if len(full) and known.languages:
                starts = (np.cumsum(lengths) - lengths)[full]
                p = known.word_probabilities(words, lengths)
                mean[full] = np.add.reduceat(p, starts, axis=0, dtype=np.float64) / np.array(lengths)[full, None]
            best = mean.argmax(1)
            names += [known.languages[b] if m[b] > 0 else "und" for b, m in zip(best, mean)]
            scores += np.minimum(mean.max(1), 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # A filter on the result would otherwise be pushed below it and label every text a second time.
    found = predict.asNondeterministic()(F.col(text))
    return docs.select(*own, found.alias("_found")).select(*own, "_found.lang_pred", "_found.score")


def label_words(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``words``: each word of the text, lower-cased, and its most likely language."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<word: string, lang: string>>")
    def label(texts: pd.Series) -> pd.Series:
        out = []
        for words, lengths in _blocks(texts):
            best = sent.value.word_probabilities(words, lengths).argmax(1) if words else []
            pairs = [{"word": w, "lang": sent.value.languages[b]} for w, b in zip(words, best)]
            ends = np.cumsum(lengths)
            out += [pairs[e - n:e] for e, n in zip(ends, lengths)]
        return pd.Series(out, dtype=object)
    return docs.withColumn("words", label(F.col(text)))

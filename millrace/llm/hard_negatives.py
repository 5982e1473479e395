"""Hard negatives: rows of another label that score close to an anchor's own kind.

A threshold join finds them without scoring every pair in full.  The dimensions of a
vector are put in order of weight, and those at the end are left out of the index as
long as their norm shows that they cannot lift any score over the threshold.  Partial
scores over the indexed dimensions are summed up; pairs that cannot reach the threshold
with what remains are dropped, and the others get their exact score.  The threshold
then goes down, and the index grows, until each anchor has what it looks for or its
lower limit is reached.

Rows and anchors are dealt to blocks of bounded size, and each task joins one block of
anchors with one of rows.  A task keeps no more of an anchor's finds than are asked for
in all, so what is merged afterwards stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import stored

BLOCK = 4096             # rows, and anchors, of a block
ANCHORS = 512            # anchors joined with a block of rows at a time
PART = 8                 # dimensions indexed together
LEVELS = (0.1, 0.3, 0.6, 1.0)   # how far each threshold lies down the way to the lower limit
EVERY = (1 << 63) - 1    # limit of a window that takes any score


def vectors(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Whole-number vectors, floor(scale * x), in rows; short ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


class PartialScores:
    """Inner products of anchors ``q`` with rows ``x``, worked out as far as thresholds need.

    Scores are whole numbers.  They are summed up in the smallest type in which no sum
    can lose a digit.
    """

    def __init__(self, q: np.ndarray, x: np.ndarray):
        order = np.argsort(-np.square(x).sum(0), kind="stable")
        q, x = q[:, order], x[:, order]
        self.starts = [*range(0, x.shape[1], PART), x.shape[1]]
        # Norm of what is left from each part on.
        rest = lambda m: np.stack([np.sqrt(np.square(m[:, i:]).sum(1)) for i in self.starts], 1)
        self.q_rest, self.x_rest = rest(q), rest(x)
        self.most = self.q_rest[:, 0] * self.x_rest[:, 0].max(initial=0)
        top = self.most.max(initial=0)
        kind = np.float32 if top < 2**23 else np.float64 if top < 2**52 else object
        whole = np.vectorize(int, otypes=[object]) if kind is object else lambda m: m.astype(kind)
        self.q, self.x = whole(q) if q.size else q, whole(x) if x.size else x
        self.indexed = np.zeros(len(x), np.int64)
        self.sums = np.zeros((len(x), len(q)), kind)

    def reaching(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that score at least the anchor's entry in ``least``."""
        open_q = np.isfinite(least)
        need = (self.x_rest[:, :-1] * self.q_rest[open_q, :-1].max(0) * 1.001 >= least[open_q].min()).sum(1)
        for c, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            rows = np.flatnonzero((self.indexed <= c) & (need > c))
            if len(rows):
                self.sums[rows] += self.x[rows, start:end] @ self.q[:, start:end].T
        self.indexed = np.maximum(self.indexed, need)
        left = self.x_rest[np.arange(len(self.x)), self.indexed][:, None] * self.q_rest.T[self.indexed]
        row, anchor = np.nonzero(self.sums + left * 1.001 >= least)
        score = np.empty(len(row), object if self.sums.dtype == object else np.int64)
        for at in range(0, len(row), 1 << 18):
            r, a = row[at:at + (1 << 18)], anchor[at:at + (1 << 18)]
            full = self.sums[r, a]
            for c in np.unique(self.indexed[r]).tolist():
                some = np.flatnonzero(self.indexed[r] == c)
                start = self.starts[c]
                if start < self.x.shape[1]:
                    full[some] += (self.x[r[some], start:] * self.q[a[some], start:]).sum(1)
            score[at:at + (1 << 18)] = full
        score = score.astype(np.int64)   # fails for scores beyond 64 bits
        good = score >= least[anchor]
        return anchor[good], row[good], score[good]


def first_in_windows(q: np.ndarray, x: np.ndarray, may: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                     k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The first ``k`` rows in each of an anchor's score windows, higher scores and then smaller ids first.

    ``may`` (rows x anchors) says which rows an anchor looks at; ``low`` and ``high`` are
    anchors x windows.  Yields window, anchors, rows and scores.
    """
    found = PartialScores(q, x)
    top = np.minimum(high.max(1), np.ceil(found.most * 1.001) + 1)
    bottom = np.maximum(low.min(1), -np.ceil(found.most * 1.001) - 1)
    todo = top >= bottom
    for level in LEVELS:
        if not todo.any():
            return
        # The last level lies no higher than the limit, however the limit was rounded.
        least = np.where(todo, bottom - np.abs(bottom) * 1e-15 if level == 1 else np.floor(top - (top - bottom) * level), np.inf)
        anchor, row, score = found.reaching(least)
        use = may[row, anchor]
        anchor, row, score = anchor[use], row[use], score[use]
        inside = [(low[anchor, w] <= score) & (score <= high[anchor, w]) for w in range(low.shape[1])]
        full = [(np.bincount(anchor[i], minlength=len(q)) >= k) | (least <= low[:, w]) for w, i in enumerate(inside)]
        ready = todo & (np.all(full, 0) | (level == 1))
        for w, i in enumerate(inside):
            i = np.flatnonzero(i & ready[anchor])
            i = i[np.lexsort((ids[row[i]], -score[i], anchor[i]))]
            first = np.searchsorted(anchor[i], anchor[i])
            i = i[np.arange(len(i)) - first < k]
            yield w, anchor[i], row[i], score[i]
        todo &= ~ready


def _paired(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """Run ``find`` on every block of anchors with every block of rows."""
    n_rows, n_anchors = (max(1, -(-df.count() // BLOCK)) for df in (rows, anchors))
    place = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n))   # both are stored tables, so it stays the same
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    a = anchors.withColumn("a", place(n_anchors)).withColumn("r", each(n_rows))
    r = rows.withColumn("r", place(n_rows)).withColumn("a", each(n_anchors))
    return a.groupBy("a", "r").cogroup(r.groupBy("a", "r")).applyInArrow(find, schema)


def _finder(same: bool, k: int, scale: int, window: tuple[int, int] | None):
    """Task that joins two blocks: the best rows of the same label, or those of others in the windows of positives."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (anchors, rows))
            x, ids, labels = vectors(rows["vector"], width, scale), rows["id"].to_numpy(), rows["label"].to_numpy()
            for at in range(0, len(anchors), ANCHORS):
                part = anchors.slice(at, ANCHORS)
                own, kinds = part["id"].to_numpy(), part["label"].to_numpy()
                alike = labels[:, None] == kinds
                if same:
                    may, low = alike & (ids[:, None] != own), np.full((len(part), 1), -EVERY)
                    high = -low
                else:
                    score = part["scores"].to_pylist()
                    n = max(map(len, score))
                    # A window that holds nothing stands where there are fewer positives.
                    low = np.array([[-(-window[0] * s // 100) for s in row] + [EVERY] * (n - len(row)) for row in score])
                    high = np.array([[window[1] * s // 100 for s in row] + [-EVERY] * (n - len(row)) for row in score])
                    may = ~alike
                for w, a, r, s in first_in_windows(vectors(part["vector"], width, scale), x, may, ids, low, high, k):
                    out.append(pa.table({"anchor_id": own[a], "place": np.full(len(a), w), "id": ids[r], "score": s}))
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "place", "id", "score")})
        return pa.concat_tables([empty, *out])
    return run


FOUND = "anchor_id LONG, place LONG, id LONG, score LONG"


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below.

    A score is the inner product of two vectors, each component x taken as floor(scale * x).
    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores; its negatives for one of them are the ``negatives`` rows of other labels with
    the highest scores between ``window[0]`` and ``window[1]`` per cent of the positive's.
    Equal scores go by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, and no row where a window is empty.

    Rows without id or label, without vector or with a component that is null or not finite
    take no part.  Of rows that share an id, the first by label and vector does.  Vectors
    of different lengths compare as if the shorter one ended in zeros.  A score beyond 64
    bits fails the job.  Other columns are ignored, and an empty table gives an empty result.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & v.isNotNull() & finite)
              .select(F.col(row_id).cast("long").alias("id"), F.struct(F.col(label).alias("label"), v.alias("vector"), is_anchor.alias("anchor")).alias("row")))
    usable = stored(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    anchors = stored(usable.where("anchor").drop("anchor"), "anchors")
    usable = usable.drop("anchor")

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)

    own = first(_paired(anchors, usable, _finder(True, positives, scale, None), FOUND), ["anchor_id"], positives)
    # No score of a negative lies in the window of a positive below zero.
    own = own.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    ready = stored(anchors.join(own, anchors["id"] == own["anchor_id"])
                   .select("id", "label", "vector", F.col("positives.id").alias("ids"), F.col("positives.score").alias("scores")), "anchors-with-positives")
    found = first(_paired(ready.drop("ids"), usable, _finder(False, negatives, scale, window), FOUND), ["anchor_id", "place"], negatives)
    of = ready.select(F.col("id").alias("anchor"), "ids", "scores")
    return (found.join(of, F.col("anchor_id") == F.col("anchor"))
            .select("anchor_id", F.get("ids", F.col("place").cast("int")).alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), F.get("scores", F.col("place").cast("int")).alias("positive_score"), F.col("score").alias("negative_score")))

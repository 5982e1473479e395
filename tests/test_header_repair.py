"""Names of misplaced columns, on made-up exports whose columns come in another order."""

import datetime as dt
import itertools
import random

from conftest import objects_frame
from millrace.plans.header_repair import misplaced_columns, share_names
from millrace.plans.ingest import Ingest
from millrace.registry import DEFAULT_HEADERS, Registry

RUN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
CD, AB = DEFAULT_HEADERS["CD"], DEFAULT_HEADERS["AB"]


def cd_row(rnd, code):
    # The measures of the two products overlap: what is A in one is B in the other.
    means = {"CD001": (10, 14, 20, 30), "CD002": (14, 10, 30, 20)}[code]
    return [code, f"U{rnd.randrange(10**6):07}", *[rnd.choice([f"{rnd.gauss(m, m / 20):.2f}"] * 20 + ["NA"]) for m in means]]


def text(header, rows):
    return "\n".join(",".join(r) for r in [header, *rows]) + "\n"


def found(spark, files):
    rows = misplaced_columns(Ingest(*objects_frame(spark, files), Registry.default(), RUN)).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["col_pos"])):
        assert r["misplaced"] == (r["best_name"] != r["position_name"])
        out.setdefault(r["source_file"], []).append(r["best_name"])
    return out


def test_columns_are_named_by_field_then_by_values(spark):
    rnd = random.Random(7)
    files = {f"raw/{code}.csv": text(CD, [cd_row(rnd, code) for _ in range(300)]) for code in ("CD001", "CD002")}
    right = {}
    for i, order in enumerate([(0, 1, 2, 3, 4, 5), (0, 5, 4, 3, 2, 1), (2, 3, 0, 1, 5, 4), (3, 2, 1, 5, 0, 4)]):
        for code in ("CD001", "CD002"):
            rows = [cd_row(rnd, code) for _ in range(100)]
            header = ["Production Code" if c == 0 else f"field {c}" for c in order]
            files[f"raw/x{i}{code}.csv"] = text(header, [[r[c] for c in order] for r in rows])
            right[f"raw/x{i}{code}.csv"] = [CD[c] for c in order]
    files["raw/swapped.csv"] = text([*AB[:4], AB[5], AB[4]], [["AB001", "P", "1", "O", "5", "6"]])
    files["raw/twice.csv"] = text([*CD[:4], CD[3], CD[5]], [cd_row(rnd, "CD001") for _ in range(100)])
    files["raw/empty.csv"] = text([*AB[:5], "?"], [["AB001", "", "", "", "", ""]])
    right |= {"raw/swapped.csv": [*AB[:4], AB[5], AB[4]], "raw/twice.csv": CD, "raw/empty.csv": AB}
    assert found(spark, files) == right


def test_names_are_shared_as_well_as_possible():
    rnd = random.Random(3)
    for n in range(1, 6):
        score = {(p, name): rnd.random() for p in range(n) for name in "abcde"[:n]}
        best = max(itertools.permutations("abcde"[:n]), key=lambda names: sum(score[p, x] for p, x in enumerate(names)))
        assert share_names([(p, x, s) for (p, x), s in score.items()]) == dict(enumerate(best))
    assert share_names([(1, "a", 0.0)]) == {1: "a"}

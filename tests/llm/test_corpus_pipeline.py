"""The whole pipeline on a small corpus.  All texts are made up for the test."""

from collections import Counter

import corpus_pipeline

WORDS = {"xx": ["bala", "balo", "kabala", "lobal", "dola"], "yy": ["schnick", "schnack", "krisch", "schurz", "brosch"]}


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, tmp_path):
    text = lambda i, lang: " ".join(WORDS[lang][(i * 7 + k * k + k // 5) % 5] + "aeiou"[(i + k * i) % 5] + WORDS[lang][(i + k) % 5] for k in range(40 + i % 9))
    rows = [(i, text(i, lang) + "\nA line that all share", lang, "ab"[i % 2]) for i in range(60) for lang in [("xx", "yy")[i // 2 % 2]]]
    rows += [(100, rows[7][1], "yy", "a"), (101, None, "xx", "a"), (102, "12 34", "xx", "a")]
    # The last four columns have names that operators use for columns of their own.
    df = spark.createDataFrame([(i, t, lang, s, len(t or ""), f"s{i}", i, i + 1, i + 2) for i, t, lang, s in rows],
                               "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score STRING, n_lines LONG, _found LONG, _coded LONG")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == df.columns, name
        assert all((r["score"], r["n_lines"], r["_found"], r["_coded"]) == (f"s{r['doc_id']}", r["doc_id"], r["doc_id"] + 1, r["doc_id"] + 2) for r in docs.collect()), name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and not {100, 101, 102} & {r["doc_id"] for r in out} and max(Counter(r["doc_id"] for r in out).values()) <= 2
    whole = {i: (t, lang) for i, t, lang, _ in rows}
    assert all((r["text"] + "\nA line that all share", r["lang"]) == whole[r["doc_id"]] and r["n_tokens"] == len(r["token_ids"]) / 4 for r in out)

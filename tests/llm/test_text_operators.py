"""Text operators against brute force and round trips.  All rows are made up for the test."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import bpe, chat, exact_dedup, fingerprints, language_id, line_dedup, mixing, simhash, url_filter, warc

DOCS = "doc_id LONG, text STRING, source STRING, t1 STRING, row STRING"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = " ".join(f"word{i * i % 977}" for i in range(6000))
ROWS = [(1, "One  two\nshared line\nthree", "a"), (2, "One two\n SHARED line \nthree", "a"), (3, None, None), (4, "", "b"),
        (5, LONG, "b"), (5, LONG, "b"), (None, "shared line", "a"), (7, "12 34", None), (8, LONG + " end", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], DOCS)


def test_maximal_conversations_are_rendered_once(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes <|im_end|>"), (3, 1, "assistant", "yes <|im_end|>"), (4, 0, None, None), (None, None, "user", "")]
    df = spark.createDataFrame(turns, "conv_id LONG, turn INT, role STRING, text STRING")
    got = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert set(got) == {2, 4, None} and got[2]["copies"] == 2 and got[2]["n_turns"] == 2
    assert got[2]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes <| im_end|><|im_end|>\n"
    assert got[4]["text"] == "<|im_start|>unknown\n<|im_end|>\n"
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_turns_without_conversation_stand_alone(spark):
    turns = [(None, i % 3, "user", f"made up {i % 5}") for i in range(60)] + [(1, 0, "user", "made up 0"), (2, 0, "user", "made up 1"), (2, 1, "user", "more")]
    df = spark.createDataFrame(turns, "conv_id LONG, turn INT, role STRING, text STRING")
    got = sorted((r["conv_id"] or 0, r["n_turns"], r["copies"], r["text"].count("made up")) for r in chat.format_conversations(df).collect())
    assert got == [(0, 1, 3, 1)] * 3 + [(1, 1, 4, 1), (2, 2, 1, 1)]


def test_common_lines_go_from_all_documents(docs):
    out = line_dedup.drop_common_lines(docs, min_docs=3)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    held = Counter(k for _, t, _ in ROWS for k in {key(x) for x in (t or "").split("\n")} if k)
    want = Counter((i, "\n".join(x for x in (t or "").split("\n") if held[key(x)] < 3)) for i, t, _ in ROWS)
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == want
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_archives_come_back_whole_for_any_range_size(spark):
    html = "<p>" + "é" * 200
    pages = spark.createDataFrame([(1, "http://a\nb", html), (2, None, html), (3, "u", "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id LONG, url STRING, html STRING")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(pages).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got == {1: (403, digest(html), "response", None), 2: (403, digest(html), "revisit", 1), 3: (5, digest("short"), "response", None),
                   4: (5, digest("short"), "response", None), 5: (0, digest(""), "response", None)}
    files = warc.write_archives(warc.mark_revisits(pages))
    assert [warc.read_archives(files, n).count() for n in (37, 400, 1 << 20)] == [5] * 3
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_exact_duplicates_keep_one_row_of_each_text(docs, monkeypatch):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    sizes = Counter(norm(t) for _, t, _ in ROWS)
    want = Counter((i, sizes[norm(t)]) for i, t, _ in ROWS)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["group_size"]) for r in rows) == want and sum(r["kept"] for r in rows) == len(sizes)
    # Chunks that share an identifier must not make texts equal.
    monkeypatch.setattr(exact_dedup, "hash_pair", lambda c: (F.length(c).cast("long"), F.lit(0).cast("long")))
    again = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["group_size"]) for r in again) == want
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_languages_of_mixed_text(spark):
    words = {"xx": ["bala", "balo", "kabala", "lobal"], "yy": ["schnick", "schnack", "krisch", "schurz"]}
    text = lambda lang, i: " ".join(words[lang][(i * 7 + k * k) % 4] for k in range(30 + i % 5))
    train = spark.createDataFrame([(text(lang, i), lang) for i in range(60) for lang in words], "text STRING, lang STRING")
    model = language_id.learn(train)
    df = spark.createDataFrame([(1, "kabala balo balo"), (2, "krisch schnack"), (3, None), (4, "12 ²"), (5, "")], "id LONG, text STRING")
    assert {r["id"]: r["lang_pred"] for r in language_id.identify(df, model).collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    both = df.limit(1).withColumn("text", F.lit("bala balo kabala lobal schnick krisch schurz schnack"))
    assert [w["lang"] for w in language_id.label_words(both, model).first()["words"]] == ["xx"] * 4 + ["yy"] * 4
    nothing = language_id.learn(train.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(df, nothing).collect()} == {"und"}


def test_a_language_with_few_documents_is_learned_beside_very_long_ones(spark):
    line = lambda words, i, n: " ".join(words[(i * 7 + k * k + k // 9) % len(words)] + chr(97 + (i + k * k) % 26) for k in range(n)) + ". "
    long = "".join(line(["bala", "balo", "kabala", "lobal"], i, 50) + str(i) for i in range(30_000))
    rare = line(["schnick", "schnack", "krisch", "schurz"], 1, 30)
    train = spark.createDataFrame([(long, "xx"), ("bala balo", "xx"), (rare, "yy")], "text STRING, lang STRING")
    model = language_id.learn(train)
    df = spark.createDataFrame([(1, "kabala balo balo"), (2, "krischa schnackb schnickc")], "id LONG, text STRING")
    assert {r["id"]: r["lang_pred"] for r in language_id.identify(df, model).collect()} == {1: "xx", 2: "yy"}
    sample = language_id._sample(train, 50, 20)
    assert Counter(sample["lang"]) == {"xx": 21, "yy": 1} and "bala balo" in set(sample["passage"])


def test_documents_without_any_language_stay(spark):
    import corpus_pipeline
    df = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 34", None)], "doc_id LONG, text STRING, lang STRING")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, df, "").collect()] == [(1, "some words", None)]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s, "x", "y") for i, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 300)]
    df = spark.createDataFrame(rows, DOCS)
    got = mixing.taken_words(df).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source_size" if got.source_size.nunique() == 3 else "target").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 7).all()
    assert got.sort_values("doc_id").taken.tolist() == mixing.taken_words(df.repartition(7)).toPandas().sort_values("doc_id").taken.tolist()
    assert mixing.taken_words(df.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    edited = LONG[:20000] + "something else" + LONG[20000:]
    df = spark.createDataFrame([(LONG, LONG), (LONG, edited), (LONG, "".join(chr(97 + i * i * i % 23) for i in range(len(LONG)))), (None, "")], "a STRING, b STRING")
    fp = fingerprints.document_fingerprint
    same, near, far, empty = (r[0] for r in df.select(fingerprints.likeness(fp("a"), fp("b"))).collect())
    assert same == 1 and near > 0.9 and far < 0.4 and empty == 1


def test_repetitive_texts_are_like_their_edited_versions_only(spark):
    texts = [(w + " ") * (24_000 // (len(w) + 1)) for w in ("over and over again", "the same words once more", "nothing new in this line", "round it goes")]
    rows = [(i, t, t[:18_000] + LONG[:6000], texts[i - 1]) for i, t in enumerate(texts)]
    fp, like = fingerprints.document_fingerprint, fingerprints.likeness
    df = spark.createDataFrame(rows, "id LONG, a STRING, edited STRING, other STRING")
    got = df.select(like(fp("a"), fp("edited")).alias("near"), like(fp("a"), fp("other")).alias("far")).collect()
    assert all(r["near"] > 0.7 and r["far"] < 0.4 for r in got), got


def test_near_keys_find_all_fingerprints_within_three_bits():
    rng = np.random.default_rng(0)
    a = rng.integers(-2**63, 2**63 - 1, 3000)
    b = a.copy()
    for _ in range(3):
        b ^= np.int64(1) << rng.integers(0, 63, len(a))
    look, found = simhash.bucket_keys(a)[0], simhash.bucket_keys(b)[1]
    assert {i for i, _ in set(zip(*look)) & set(zip(*found))} == set(range(len(a)))


def test_near_duplicates_form_groups(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS) and {r["component_id"] for r in rows if r["doc_id"] in (5, 8)} == {5}
    assert {r["component_id"] for r in rows if r["doc_id"] in (3, 4)} == {3}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect())[5] == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.com/x", "http://Example.com/en/1?q", "https://www.example.com/en/1", "http://n.net/es/", "http://x.org/", None, "nothing", "http://com"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(df).collect()}
    assert got == {0: ("a.com", "/x", "com/"), 1: ("example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/1", "www.example.com/en/"),
                   3: ("n.net", "/es/", "net/es/"), 4: ("x.org", "/", None), 5: ("", "", None), 6: ("", "", None), 7: ("com", "", None)}
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_url_scores_come_from_exact_counts_for_many_random_ids(spark):
    ids = np.random.default_rng(0).integers(0, 36, (6000, 32))
    urls = [f"http://{('a.com/', 'b.net/es/', 'c.org/')[i % 3]}" + "".join("0123456789abcdefghijklmnopqrstuvwxyz"[c] for c in x) for i, x in enumerate(ids)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")
    trains = [r[0] for r in df.orderBy("page_id").select(F.pmod(F.xxhash64("url"), F.lit(url_filter.FOLDS)) > 0).collect()]
    grams = lambda u: ((("\0" * 5 + u + "\n")[i - k:i], ("\0" * 5 + u + "\n")[i]) for i in range(5, len(u) + 6) for k in range(6))
    full, context = (Counter(), Counter()), (Counter(), Counter())
    for i, u in enumerate(urls):
        if i % 3 < 2 and trains[i]:
            full[i % 3].update(grams(u))
            context[i % 3].update(c for c, _ in grams(u))

    def log_p(model, u):
        total, p = 0, 1
        for c, x in grams(u):
            p = (full[model][c, x] + 2 * (p if c else 1 / 256)) / (context[model][c] + 2)
            total += np.log(p) if len(c) == 5 else 0
        return total / (len(u) + 1)
    got = {r["page_id"]: r["score"] for r in url_filter.judge_urls(df).collect()}
    assert len(got) == len(urls)
    assert max(abs(got[i] - log_p(1, urls[i]) + log_p(0, urls[i])) for i in range(0, len(urls), 40)) < 1e-6


def test_token_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    texts = ["", "It's  a test\n\n of   spaces ", "a<|endoftext|> b\0\0c", "ß中文😀 x\x85", "a" * 3000, LONG, "²³ Ⅷ 12ab--=="]
    df = spark.createDataFrame([*((i, t) for i, t in enumerate(texts)), (99, None)], "doc_id LONG, text STRING")
    own = Tokenizer.from_file(TOKENIZER)
    for r in bpe.encode_documents(df, TOKENIZER).collect():
        ids = own.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == own.decode(ids, skip_special_tokens=False)

"""Token alignment against a plain version.  All texts are made up for the test."""

import hashlib
import os
from collections import Counter

from millrace.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["A plain line of text, twice. A plain line of text, twice.", None, "", " ", "  two  spaces\n\n and\ttabs ", "ß中文😀 x\x85 é<|endoftext|> </s> <0x41>",
         "has the sign ▁ in it", "x" * 5000 + " end", "A plain line of text, twice. A plain line of text, twice.", "a\0b", "Un café, s'il vous plaît: 12,345.67!",
         " " * 120_000 + "far", "\n"]


def plain_alignment(texts):
    """Groups and links of each text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {v: k for k, v in alignment.token_bytes(open(FILES[0], encoding="utf-8").read()).items()}
    sizes = {i: len(t) for t, i in letters.items()}
    out = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != data:
            out.append(([], [], "", []))
            continue
        groups, links, i, j, end_a, end_b = [], [], 0, 0, sizes[a[0]], len(pieces[0])
        ga, gb = [a[0]], [b[0]]
        while True:
            links.append((a[i], b[j]))
            if end_a == end_b:
                groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                if end_a == len(data):
                    break
                i, j = i + 1, j + 1
                ga, gb, end_a, end_b = [a[i]], [b[j]], end_a + sizes[a[i]], end_b + len(pieces[j])
            elif end_a < end_b:
                i += 1
                ga.append(a[i])
                end_a += sizes[a[i]]
            else:
                j += 1
                gb.append(b[j])
                end_b += len(pieces[j])
        out.append((a, b, ";".join(groups), links))
    return out


def test_alignment_equals_a_plain_one(spark, monkeypatch):
    rows = [(i % 10 if i != 3 else None, t, 5, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING, pair INT, block STRING").repartition(3)
    plain = plain_alignment(TEXTS)
    got = Counter(tuple(r) for r in alignment.align_documents(df, *FILES).collect())
    assert got == Counter((r[0], len(a), len(b), g) for r, (a, b, g, _) in zip(rows, plain))

    held = Counter(p for _, _, _, links in plain for p in set(links))
    top = {}
    for (a, _), n in held.items():
        top[a] = max(n, top.get(a, 0))
    want = Counter((r[0], len(a), len(b), g.count("|"), len(links), sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links),
                    hashlib.sha256(g.encode()).hexdigest() if g else "") for r, (a, b, g, links) in zip(rows, plain))
    for block_bytes in (1 << 24, 10):
        monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
        assert Counter(tuple(r) for r in alignment.alignment_statistics(df, *FILES).collect()) == want
    assert alignment.alignment_statistics(df.limit(0), *FILES).count() == 0

"""Aligned tokens against a plain count over all pairs; all texts are made up."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dosewatch.llm.alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "The quick brown fox", "the quick  fox\n\n  jumps", "naïve café 漢字 😀😀 ñ", "a▁b loses its mark", "\x00 zero",
    "<|endoftext|> <s> <0x41>", "ﬁne Ⅷ ́x", "don't we'll 12345 3.14", "The quick brown fox", "é" * 50 + "漢" * 50, "word " * 3000,
]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def by_hand(docs, files):
    """Links found by comparing all byte ranges, from nothing but decoded tokens."""
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible)}

    def spans(tokens):
        out, at = [], 0
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    rows, held = {}, Counter()
    for doc_id, text in docs:
        whole = (" " + text).encode() if text else b""
        e = a.encode(" " + text, add_special_tokens=False) if text else None
        ta = [(i, bytes(byte[c] for c in t)) for i, t in zip(e.ids, e.tokens)] if text else []
        tb = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]] if text else []
        if any(b"".join(t for _, t in side) != whole for side in (ta, tb)):
            ta = tb = []
        ta, tb = spans(ta), spans(tb)
        links = [(i, j) for i, s, t in ta for j, u, v in tb if s < v and u < t]
        held.update(set(links))
        cuts = sorted({t for *_, t in ta} & {v for *_, v in tb})
        groups = ";".join("|".join(",".join(str(i) for i, s, t in side if lo <= s and t <= hi) for side in (ta, tb))
                          for lo, hi in zip([0, *cuts], cuts))
        rows[doc_id] = (len(ta), len(tb), len(cuts), links, groups)
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return {k: (na, nb, ng, len(ls), sum(held[x] == best[x[0]] for x in ls), sum(held[x] for x in ls), g)
            for k, (na, nb, ng, ls, g) in rows.items()}


@pytest.mark.parametrize("block_chars", [1, 1000, 1 << 22])
def test_alignment_matches_all_pairs(spark, files, block_chars):
    docs = [(i, t) for i, t in enumerate(TEXTS[:-1] + ["word " * 200])]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, groups string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(df, *files, block_chars=block_chars).collect()}
    assert got == by_hand(docs, files)
    assert got[6] == got[0] == (0, 0, 0, 0, 0, 0, "")


def test_empty_and_repeated_rows(spark, files):
    df = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert align_tokens(df.limit(0), *files).count() == 0
    got = align_tokens(df, *files, digest=True).collect()
    assert len(got) == 3 and len({tuple(r) for r in got}) == 2 and {len(r.groups) for r in got} == {64}
    assert {r.count_sum // r.n_links for r in got if r.doc_id} == {2}

"""Spans of personal data against Python's own patterns.  All addresses and numbers
are made up for the test."""

import random
import re

from dosewatch.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def accepted(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    return {"email": True, "ip": kind != "ip" or all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in span.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_hand(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items() for m in re.finditer(p, text or "")
            if accepted(kind, m.group())]


ODD = [
    None, "", "nothing here", "a@b.c", "x.y+z@host.example.org.", "😀é a@b.c_d@e.f@g.h", "a@b..c a@@b.c @b.c a@b", "a@b.c" + ".d" * 30000,
    "x" * 5000, "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255 1.2.3", "1" * 100000 + ".2.3.4", "4111 1111-1111 1111, 4111111111111112",
    "4111111111111111 4111111111111111", "+1 (509) 555-6973 190.1.2.3", "+1 (509) 555-6973", "+1 509 555 6973\n+44 20 7946 0958 ", "+" * 50000 + "12345678",
    "+1" + "-" * 50000, "5 " * 40000, "é +1 (509) 555-6973, mail o.n@e.example 10.0.0.1\n" * 700,
]


def test_base_spans_are_the_patterns_own(spark):
    random.seed(5)
    pieces = ["+1 ", "(509)", " 555-", "6973", "@", "ab.c", "10.0.0.1", ".", " ", "4111111111111111", "-", "é", "\n", "%", "7"]
    texts = ODD + ["".join(random.choices(pieces, k=random.randrange(2, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = find_personal_data(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        want = by_hand(texts[r.doc_id])
        assert r.base == ",".join(want), texts[r.doc_id][:100]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in PATTERNS]
        spans = r.spans.split(",") if r.spans else []
        assert set(want) <= set(spans) and len(spans) == len(want) + r.n_added


def test_long_texts_take_no_longer_than_their_length(spark):
    """Texts that patterns could start to match at every character."""
    texts = ["x" * 2_000_000, "+" * 2_000_000, "1" * 2_000_000, "a@" * 1_000_000, "7 " * 1_000_000 + "x 1.2.3.4"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.base for r in got} == {0: "", 1: "", 2: "", 3: "", 4: "ip:2000002:2000009"}


def test_trees_add_what_stands_too_close(spark):
    """Phone numbers right before an address or another number are one number that is too
    long to the strict pattern.  Order numbers that fail the checksum are no cards."""
    random.seed(6)

    def phone():
        return f"+1 ({random.randrange(200, 999)}) 555-{random.randrange(10**4):04d}"

    def text(i):
        words = " ".join(random.choices(("ward", "nurse", "report", "of", "the"), k=8))
        if i % 40 == 0:
            return f"{words} {phone()} 190.137.{i % 256}.4 {words}"
        number = str(random.randrange(10**15, 10**16))
        return f"{words} {phone()} {words}" if i % 2 else f"{words} {number if not luhn(number) else 'none'} {words}"

    texts = [text(i) for i in range(1500)]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {True: [], False: []}
    for r in got:
        m = re.search(r"\+1 \(\d+\) 555-\d{4}", texts[r.doc_id])
        if m:
            found[r.doc_id % 40 == 0].append(f"phone:{m.start()}:{m.end()}" in r.spans.split(","))
        else:
            assert r.spans == ""
    assert all(found[False]) and sum(found[True]) >= 0.9 * len(found[True]) > 30


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, None)], "doc_id long, text string")
    assert find_personal_data(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.spans) for r in find_personal_data(docs).collect()) == [(0, ""), (1, "email:0:5"), (1, "email:0:5")]

"""Rearranged texts against a plain reading of the definition; all texts are made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosewatch.llm.fill_in_middle import (
    ArrayContainer, BitmapContainer, BoundarySet, Markers, RunContainer, container, rearrange_texts, restored,
)

TEXTS = [
    None, "", "\n", "one line", "one line\n", "a\nb\nc", "é\n漢字\n😀 end\n\n\n", "has <M> in it\nx\n", "<P", "a <\nb <S\n<",
    "\r\n\x00\n  \n", "word " * 30000 + "\n" + "x\n" * 40000 + "é" * 70000 + "\n" * 70000, "same\nrow\n", "same\nrow\n",
]


def by_hand(doc_id, text, rearranged=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("shares", [(100, 50), (40, 100), (0, 50)])
def test_texts_are_rearranged_and_restored(spark, shares):
    rows = [(100 * k + i, t, "other") for k in range(12) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = rearrange_texts(docs, 7, *shares).withColumn("back", restored("output", "form")).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, texts[r.doc_id], *shares)
        assert r.back == texts[r.doc_id]


def test_other_markers_and_empty_tables(spark):
    markers = Markers("[pre]", "[suf]", "[mid]")
    docs = spark.createDataFrame([(None, "a\n<P>b\nc"), (1, "x [suf] y")], "doc_id long, text string")
    got = rearrange_texts(docs, markers=markers).withColumn("back", restored("output", "form", markers)).collect()
    assert {r.back for r in got} == {"a\n<P>b\nc", "x [suf] y"} and {r.form == "plain" for r in got} == {True, False}
    assert rearrange_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("low, kind", [
    (np.arange(0, 60000, 20), ArrayContainer), (np.flatnonzero(np.arange(65536) % 7 < 3), BitmapContainer),
    (np.r_[5:9000, 9001:9003, 65535], RunContainer), (np.array([65535]), ArrayContainer),
])
def test_containers_select(low, kind):
    held = container(low)
    assert isinstance(held, kind)
    assert [held.select(k) for k in range(len(low))] == low.tolist()


def test_boundaries_of_long_texts():
    text = b"x" * 65535 + b"\n" + b"\n" * 200000 + b"ab\n" * 50000 + b"y" * 100000
    lines = BoundarySet(np.frombuffer(text, np.uint8))
    ends = [m.end() for m in re.finditer(rb"[^\n]*\n|[^\n]+", text)]
    assert len(lines) == len(ends)
    assert [lines.cut_after(k) for k in (0, 1, 2, 65536, 200001, 200002, 250001, len(ends))] == [0] + [
        ends[k - 1] for k in (1, 2, 65536, 200001, 200002, 250001, len(ends))]

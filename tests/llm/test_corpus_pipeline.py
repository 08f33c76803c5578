"""What each stage of the corpus pipeline keeps, on made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, COPY, NEAR, QUOTE, DIGITS, NULL = range(60), 100, 101, 102, 103, 104


def sentence(rnd, n, letters):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(17)
    texts = {i: sentence(rnd, 80, "abcdefgh" if i % 2 else "mnopqrst") for i in CLEAN}
    texts[COPY] = texts[3].replace(" ", "\n ")
    texts[NEAR] = texts[5] + " abc"
    texts[QUOTE] = sentence(rnd, 150, "abcdefgh") + " " + texts[7][:400] + " " + sentence(rnd, 150, "abcdefgh")
    texts[DIGITS], texts[NULL] = "12 34 !", None
    return [(i, t, "aa" if i % 2 else "mm", "web", t and len(t)) for i, t in texts.items()]


def run_stage(spark, name, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dict(pipeline.STAGES)[name](spark, docs, "unused")
    assert name == "packing" or sorted(found.columns) == sorted(docs.columns)
    return found.collect()


@pytest.mark.parametrize("stage, dropped", [
    ("language", {DIGITS, NULL}), ("exact copies", {COPY}), ("near copies", {COPY, NEAR}), ("passages", set()),
])
def test_stages_drop_what_they_should_and_keep_the_rest(spark, rows, stage, dropped):
    given = [(i, t, "aa" if i in (COPY, NEAR, QUOTE) else lang, *rest) for i, t, lang, *rest in rows]
    kept = run_stage(spark, stage, given)
    assert {r[0] for r in given} - {r.doc_id for r in kept} == dropped
    assert len(kept) == len(given) - len(dropped)


def test_quoted_passages_are_cut_out(spark, rows):
    given = {r[0]: r[1] for r in rows}
    kept = {r.doc_id: r for r in run_stage(spark, "passages", rows)}
    assert given[7][5:395] not in kept[QUOTE].text and len(given[QUOTE]) - len(kept[QUOTE].text) in range(400, 404)
    assert kept[QUOTE].n_chars == len(kept[QUOTE].text)
    assert all(kept[i].text == given[i] for i in CLEAN) and kept[NULL].text is None


def test_packing_places_every_id(spark, rows):
    pieces = run_stage(spark, "packing", rows)
    by_doc = {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for parts in by_doc.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at
            at += p.length
        assert at == parts[0].doc_tokens


def test_whole_pipeline(spark, rows, scratch):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id for r in pipeline.run(spark, scratch).collect()} == {*CLEAN, QUOTE}

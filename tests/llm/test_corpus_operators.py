"""The corpus operators on small made-up rows, against brute-force versions,
exact round trips or held-out accuracy."""

import hashlib
import itertools
import os
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosewatch.llm import (byte_bpe, code_search, exact_dedup, langid, near_dedup, packing, passage_dedup, toxicity, url_rules, warc)

SCHEMA = "doc_id long, text string, digest string, keep_id long"  # two columns that operators use too
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], SCHEMA)


def sentence(rnd, n, letters="abcdefgh"):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(4)
    base = [sentence(rnd, n) for n in (60, 80, 200, 3000)]
    edited = base[1].split()
    edited[40] = "changed"
    shared = sentence(rnd, 20)
    return [*base, None, "", " ", "a", "A", base[0], base[0].replace(" ", " \t\n", 3), " ".join(edited),
            "x " + shared + " y", "z" + shared, "e" * 300, "e" * 120, "été " * 30, "ñ", *[base[1]] * 40, "12 3.5 -"]


def test_byte_bpe_matches_the_public_library(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "it's  fine\n\n ok", "　a\xa0b\x1cc", "<|endoftext|>", "ab" * 5000]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs(spark, odd), ranks), ranks).collect()
    assert len(rows) == len(odd)
    for row in rows:
        assert row.ids == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(docs(spark, []), ranks).count() == 0


def test_packing_places_every_token_once(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = [*texts, "İstanbul ILIK Ǆ ﬁne ß 한국 日本語 don't naïve nai\u0308ve x² <|endoftext|> a's ΟΔΟΣ."]
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    pieces = packing.tokenised_pieces(docs(spark, texts), definition, size=256)
    rows = packing.pack(pieces, size=256).collect()
    found, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert packing.pack(packing.tokenised_pieces(docs(spark, []), definition)).count() == 0


def test_plan_wastes_little_room():
    rnd = random.Random(1)
    histogram = {length: rnd.randint(1, 50) for length in range(1, 257)}
    plan = packing.packing_plan(histogram, 256)
    assert {n: sum(p[2] for p in plan if p[0] == n) for n in histogram} == histogram
    sequences = max(p[3] + p[2] for p in plan)
    assert sequences * 256 < 1.01 * sum(n * c for n, c in histogram.items())


def test_exact_copies(spark, texts):
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs(spark, texts)).collect()}
    normal = [" ".join((t or "").replace("\t", " ").replace("\n", " ").split(" ")) for t in texts]
    while any("  " in t for t in normal):
        normal = [t.replace("  ", " ") for t in normal]
    assert len(rows) == len(texts)
    for i, text in enumerate(normal):
        assert (rows[i].keep_id, rows[i].group_size) == (normal.index(text), normal.count(text))
        assert rows[i].kept == (normal.index(text) == i)
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.copy_groups(docs(spark, [])).count() == 0
    assert exact_dedup.drop_copies(docs(spark, texts)).columns == ["doc_id", "text", "digest", "keep_id"]


def test_near_copies_match_all_pairs(spark):
    rnd = random.Random(7)
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(12):  # groups of near copies, one of them larger than a small node
        words = sentence(rnd, 60).split()
        for _ in range(rnd.choice([1, 3, 60])):
            copy = list(words)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(60)] = "edit" + str(rnd.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else set(w))
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = near_dedup.near_duplicates(docs(spark, texts), words=2).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_near_copies_within_a_large_template_family(spark):
    """Pairs are found among texts that share a template but aren't near copies."""
    rnd = random.Random(11)
    template, texts = [f"word{n}" for n in range(173)], []
    for k in range(300):  # similar to the others by 0.76, and every second to the one before by 0.87
        own = [f"own{k}x{n}" for n in range(27)]
        texts += [" ".join([*template, *own]), " ".join([*template, *own[:13], *[f"new{k}x{n}" for n in range(14)]])]
    rows = near_dedup.near_duplicates(docs(spark, texts), words=1).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_in_nodes_that_branch_again(spark, monkeypatch):
    """A family too large for one node: most texts are near copies of the first."""
    monkeypatch.setattr(near_dedup, "MOST", 40)
    rnd = random.Random(12)
    words = sentence(rnd, 150).split()
    texts = [" ".join(words)]
    for k in range(300):
        copy = list(words)
        for _ in range(rnd.randint(0, 6)):
            copy[rnd.randrange(150)] = f"edit{k}"
        texts.append(" ".join(copy))
    rows = near_dedup.near_duplicates(docs(spark, texts), words=2).collect()
    assert {r.component_id for r in rows} == {0}


def test_suffix_order():
    rnd = random.Random(3)
    for _ in range(2000):
        text = [rnd.randint(0, rnd.choice([1, 2, 5])) for _ in range(rnd.randint(0, 14))]
        assert passage_dedup.sort_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(texts):
    """By brute force: bytes removed, runs removed and what is left of each text."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        expected[i] = (len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    return expected


def test_repeated_passages_match_brute_force(spark, texts):
    expected = without_repeats(texts)
    rows = passage_dedup.cut_repeats(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert passage_dedup.cut_repeats(docs(spark, [])).count() == 0
    left = passage_dedup.drop_repeated_passages(docs(spark, texts))
    assert left.columns == ["doc_id", "text", "digest", "keep_id"] and left.count() == len(texts)
    whole = {i: None if texts[i] is None else kept.decode(errors="ignore") for i, (_, _, kept) in expected.items()}
    assert {r.doc_id: r.text for r in left.collect()} == whole


def test_every_occurrence_of_a_passage_goes(spark):
    """Also if the earlier document is in another partition."""
    rnd = random.Random(9)
    line, edge = sentence(rnd, 30), sentence(rnd, 12)
    texts = [f"{line} one {edge} {'-' * 90}",
             f"{line} two {line} three {line} four {'-' * 200} five {'-' * 70}" + f" six {edge} seven" * 3]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 2), "doc_id long, text string")
    rows = passage_dedup.cut_repeats(apart).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(texts)


def test_scanning_for_anchors_takes_little_memory():
    """However much text there is, besides what is found."""
    rnd = np.random.default_rng(4)
    texts = [bytes(rnd.integers(97, 123, size, np.uint8)) for size in (3_000_000, 20, 0, 1_000_000, 70)]
    tracemalloc.start()
    found = passage_dedup.find_pieces(texts, np.arange(len(texts)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6
    assert {i: int(found["start"][found["doc"] == i].min()) for i in set(found["doc"].tolist())} == {0: 0, 3: 0, 4: 0}
    last = found["start"] + found["size"]
    assert {i: int(last[found["doc"] == i].max()) for i in (0, 3, 4)} == {0: 3_000_000, 3: 1_000_000, 4: 70}


def test_each_task_matches_one_share_of_the_anchors(spark):
    """So that no task has to hold several shares at once."""
    rnd = random.Random(11)
    shared = [sentence(rnd, 9) for _ in range(200)]
    texts = [f"{sentence(rnd, 9)} {part} {sentence(rnd, 9)}" for part in shared * 2]
    found = passage_dedup.repeated_pieces(docs(spark, texts)).where("anchor is not null")
    shares = found.select(F.spark_partition_id().alias("task"), F.expr("pmod(anchor, 8)").alias("share")).distinct().collect()
    assert len(shares) == len({r.task for r in shares}) == 8


def test_archives_round_trip(spark, scratch):
    html = [None, "", "short", "short", "é" * 600, "é" * 600, "é" * 600, *[f"<p>{k}</p>" * 200 for k in range(40)]]
    pages = spark.createDataFrame([(i, f"http://a.example/ {i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[i].refers_to == (6 if i in (4, 5) else None)
        assert bytes(rows[i].payload) == (b"" if i in (4, 5) else payload)


def test_damaged_archives_are_refused():
    record = warc.build_record(7, None, b"text", hashlib.sha1(b"text").digest(), None, "2024-01-01T00:00:00Z")
    frame = zstandard.compress(record)
    assert [warc.parse_record(r)[0] for r in warc.read_records(frame + warc.GAP + frame)] == [7, 7]
    for damaged in (frame[:-3], frame + b"junkjunk"):
        with pytest.raises(warc.InvalidArchive):
            list(warc.read_records(damaged))
    with pytest.raises(warc.InvalidArchive):
        warc.parse_record(record.replace(b"text", b"tixt"))


def test_every_archive_file_has_its_dictionary(spark, scratch):
    rnd = random.Random(3)
    pages = spark.createDataFrame([(i, None, sentence(rnd, 1500)) for i in range(60)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        assert warc.train_dictionary(pages)
        warc.write_archives(pages, f"{scratch}/archives")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert {r.page_id for r in warc.read_archives(spark, f"{scratch}/archives").collect()} == set(range(60))


def test_archives_of_other_writers():
    """A compressed dictionary, a record about the archive, ids of other kinds and a
    digest by another method."""
    rnd = random.Random(4)
    dictionary = zstandard.train_dictionary(2000, [sentence(rnd, 40).encode() for _ in range(200)])
    about = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:ffffffff-0000-4000-8000-000000000001>\r\n"
             b"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n")
    page = about.replace(b"warcinfo", b"response\r\nWARC-Payload-Digest: md5:00").replace(b"software:", b"HTTP/1.1 200 OK\r\n\r\npage").replace(b": 9", b": 23")
    packed = zstandard.compress(dictionary.as_bytes())
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed + compress(about) + compress(page)
    found = [warc.parse_record(r) for r in warc.read_records(archive)]
    assert found == [(None, None, kind, None, len(body), hashlib.sha1(body).hexdigest(), body)
                     for kind, body in (("warcinfo", b"software:"), ("response", b"page"))]
    for header in (b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"):
        with pytest.raises(warc.InvalidArchive):
            warc.parse_record(about.replace(header, b"X"))


def test_languages_are_told_apart(spark):
    rnd = random.Random(5)
    alphabets = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, sentence(rnd, 30, alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "12 !", None), (902, "zzz yyy xxx www zyx " * 9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = langid.train(frame.where("doc_id < 100"))
    found = {r.doc_id: r for r in langid.identify_languages(frame, models).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[100:120])
    assert [found[i].lang_pred for i in (900, 901)] == ["und", "und"]
    assert found[900].rejected and found[901].rejected and found[902].rejected


def test_rare_languages_keep_their_unseen_texts(spark):
    rnd = random.Random(12)
    rows = [(i, sentence(rnd, 30, "abcde"), "aa") for i in range(50)] + [(i, sentence(rnd, 6, "stuvwxyz"), "rare") for i in range(50, 70)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = langid.identify_languages(frame.where("doc_id >= 53"), langid.train(frame.where("doc_id < 53"))).collect()
    assert {(r.lang_pred, r.rejected) for r in found} == {("rare", False)}


def test_toxic_words_raise_the_score(spark):
    rnd = random.Random(6)
    rows = []  # "grumblewort" and "snarkfiend" stand for insults
    for i in range(600):
        words, toxic = sentence(rnd, 40).split(), int(i % 5 == 0)
        if toxic:
            words[7], words[20] = "grumblewort", "snarkfiend"
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    detector = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id < 450").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, detector).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[450:])
    assert scores[900] == scores[901] < 0.5


def test_addresses(spark):
    rules = [url_rules.UrlRule("allow", "org/"), url_rules.UrlRule("block", "bad.org/x/"), url_rules.UrlRule("block", "com/ads/")]
    urls = ["http://A.Bad.org/x/1?q", "http://bad.org/y#f", "http://notbad.org/x/", "ftp://s.com/ads/1", "http://s.net/ads/1",
            None, "no address", "http://org", *["http://s.com/ads/2"] * 20]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()][:8]
    assert rows[:4] == [("a.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/y", "org/", "allow"),
                        ("notbad.org", "/x/", "org/", "allow"), ("s.com", "/ads/1", "com/ads/", "block")]
    assert rows[4] == ("s.net", "/ads/1", None, "block")  # by what the judged addresses have in common
    assert rows[5:] == [("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow")]
    assert url_rules.judge_urls(pages.where(F.lit(False)), rules).count() == 0


def test_many_combinations_crowd_out_no_other(spark):
    judged = [([f"path:{k}" for k in range(10)], "block")] * 20 + [(["path:news"], "allow")] * 10
    found = url_rules.learn_combinations(spark.createDataFrame(judged, "tokens array<string>, verdict string"))
    assert set(found) == {(frozenset([f"path:{k}"]), "block") for k in range(10)} | {(frozenset(["path:news"]), "allow")}


def brute_force_verdicts(judged, asked):
    """The verdict of the surest set of up to three tokens, counted for all sets."""
    total, counts = len(judged), {}
    for tokens, verdict in judged:
        for size in (1, 2, 3):
            for part in itertools.combinations(sorted(set(tokens)), size):
                counts.setdefault(part, Counter())[verdict] += 1
    sure = {}
    for part, seen in counts.items():
        verdict, n = seen.most_common(1)[0]
        if n >= url_rules.SUPPORT * total and n >= url_rules.CONFIDENCE * seen.total():
            sure[part] = (n / seen.total(), n, verdict)

    def decide(tokens):
        fits = [rule for part, rule in sure.items() if set(part) <= set(tokens)]
        best = max((rule[:2] for rule in fits), default=None)
        return {rule[2] for rule in fits if rule[:2] == best}  # several if equally sure ones disagree

    return [decide(tokens) for tokens in asked]


def test_combinations_match_brute_force(spark):
    rnd = random.Random(21)
    judged = [(rnd.sample("abcdefg", rnd.randint(1, 3)), rnd.choice(["allow", "block"])) for _ in range(60)]
    judged += [(["p", "q", "r"][:rnd.randint(2, 3)], "block" if rnd.random() < 0.9 else "allow") for _ in range(40)]
    asked = [list(t) for n in (1, 2, 3) for t in itertools.combinations("abcdefgpqr", n)]
    found = url_rules.learn_combinations(spark.createDataFrame(judged, "tokens array<string>, verdict string"))
    got = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, tokens array<string>").select(
        "i", url_rules.combination_verdict(F.col("tokens"), found).alias("verdict")).orderBy("i").collect()
    for tokens, row, want in zip(asked, got, brute_force_verdicts(judged, asked)):
        assert row.verdict in (want or {None}), tokens


def test_long_common_paths(spark):
    """Pages that share a path of 18 parts and have both verdicts don't make a
    combination of every set of the parts."""
    path = "/".join(f"part{k}" for k in range(18))
    urls = [f"http://s.com/{path}/{'good' if i % 3 else 'bad'}/{i}" for i in range(30)]
    urls += [f"http://other.net/part7/bad/{i}" for i in range(2)] + ["http://other.net/part7/x", "http://other.net/good"]
    rules = [url_rules.UrlRule("allow", f"s.com/{path}/good/"), url_rules.UrlRule("block", f"s.com/{path}/bad/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r.verdict for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == ["allow" if i % 3 else "block" for i in range(30)] + ["block", "block", "allow", "allow"]


def test_nearest_codes_match_brute_force(spark):
    rnd = random.Random(8)
    vectors = [[rnd.uniform(-1, 1) for _ in range(20)] for _ in range(60)]
    vectors += [vectors[0]] * 5
    frame = spark.createDataFrame([*enumerate(vectors), (900, None)], "id long, vector array<double>")
    found = {}
    for r in code_search.nearest_codes(frame, frame.where("id % 10 = 0"), 20, k=3).collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    assert len(found) == 7
    for i, got in found.items():
        near = sorted((sum((a > 0) != (b > 0) for a, b in zip(v, vectors[i])), j) for j, v in enumerate(vectors))
        assert sorted(got) == near[:3]
    assert code_search.nearest_codes(frame.where("id < 0"), frame.where("id < 0"), 20).count() == 0


def test_word_ids_match_the_tokenizer_in_every_script():
    """Batches of made-up texts in mixed scripts, with letters written as one or as two
    characters, among them the dotted capital I."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    tokens = packing.WordTokens(definition)
    rnd = random.Random(3)
    letters = ["\u0130", "I\u0307", "i", "I", "\u0307", "e\u0301", "\u00e9", "\u0391", "\u03a3", "\u4e2d", "\u0e01", "\u0ba8\u0bbf",
               "\U0001f600", "\u200d", "7", "\u0664", "\u00bd", "'s", "'", " ", "  ", "\n", "\u00a0", "\u2028", "\x1c", "-", "_", "\u1e9e", "\ufb01"]
    for _ in range(60):
        texts = [None, *["".join(rnd.choices(letters, k=rnd.randrange(1, 12))) for _ in range(20)]]
        got = [np.frombuffer(b, "<u4").tolist() for b in tokens.encode_batch(texts)]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_models_learn_from_long_texts_and_from_nothing(spark):
    """A language and a label that only very long texts have are learnt; without any
    labelled row nothing is, and that gives a result too."""
    rnd = random.Random(9)
    rows = [(i, sentence(rnd, 60, "abcdefgh"), "short") for i in range(30)]
    rows += [(100 + i, sentence(rnd, 9000, "rstuvwxyz"), "long") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = langid.train(frame)
    found = {r.doc_id: r.lang_pred for r in langid.identify_languages(frame, models).collect()}
    assert found == {i: lang for i, _, lang in rows}
    nothing = frame.withColumn("lang", F.lit(None).cast("string"))
    assert langid.train(nothing) is None and langid.train(frame.limit(0)) is None
    got = langid.identify_languages(frame.unionByName(frame.limit(1).withColumn("text", F.lit("12 3"))), None).collect()
    assert {r.lang_pred for r in got} == {"und"} and sum(r.rejected for r in got) == 1
    labels = frame.select("doc_id", F.when(F.col("lang") == "long", 1).otherwise(0).alias("toxic"))
    scores = toxicity.score_toxicity(frame, toxicity.train(frame, labels)).collect()
    assert min(r.score for r in scores if r.doc_id >= 100) > max(r.score for r in scores if r.doc_id < 100)
    assert toxicity.train(frame, labels.limit(0)) is None
    assert {r.score for r in toxicity.score_toxicity(frame, None).collect()} == {0.0}

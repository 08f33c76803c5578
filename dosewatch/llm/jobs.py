"""The corpus operators applied to the tables of a folder.

Every function takes the session and the folder and reads whole tables.
Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names, unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.llm import (
    alignment,
    byte_bpe,
    code_search,
    exact_dedup,
    fill_in_middle,
    langid,
    near_dedup,
    packing,
    passage_dedup,
    personal_data,
    toxicity,
    url_rules,
    warc,
)
from dosewatch.llm.common import held_out, read_table, scratch_path, staged

#: The curated address rules of the page filter.
URL_RULES = [
    url_rules.UrlRule("allow", "org/"),
    url_rules.UrlRule("block", "example.org/es/"),
    url_rules.UrlRule("block", "example.org/en/1"),
    url_rules.UrlRule("allow", "com/fr/"),
    url_rules.UrlRule("block", "com/de/"),
]


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every document and decodes its ids: token counts and digests of
    the ids (decimal, joined by spaces) and of the decoded bytes, which show
    whether two corpora or two tokenizer versions agree."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    encoded = byte_bpe.encode_texts(read_table(spark, location, "documents").select("doc_id", "text"), ranks)
    summed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                            F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"))
    return byte_bpe.decode_ids(summed, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        pieces = packing.tokenised_pieces(docs, file.read())
    return packing.pack(staged(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                             "doc_tokens"), "pieces"))


def sequence_packing(spark: SparkSession, location: str) -> DataFrame:
    """``packed_pieces`` of every document."""
    return packed_pieces(read_table(spark, location, "documents"))


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_dedup.copy_groups(read_table(spark, location, "documents"))


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, location, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by models learnt from four fifths of them."""
    docs = read_table(spark, location, "documents")
    models = langid.train(docs.where(~held_out(F.col("doc_id"))))
    return langid.identify_languages(docs, models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, location, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths."""
    docs = read_table(spark, location, "documents")
    labels = read_table(spark, location, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, directly or by way of others."""
    return near_dedup.near_duplicates(read_table(spark, location, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    return passage_dedup.cut_repeats(read_table(spark, location, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` embeddings whose binary codes are nearest to those of every
    embedding whose id is divisible by 100."""
    vectors = read_table(spark, location, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    return code_search.nearest_codes(vectors, vectors.where("id % 100 = 0"), dimensions, k)


def fill_in_middle_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Rearranges every document for training on missing middles and rebuilds its text
    from the result; both are given as digests."""
    out = fill_in_middle.rearrange_texts(read_table(spark, location, "documents"))
    back = fill_in_middle.restored("output", "form")
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(back, 256).alias("restored_sha256"))


def personal_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans that strict
    patterns find, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, location, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added")


def aligned_vocabularies(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how often their
    links recur in others."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        byte_level = file.read()
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        pieces = file.read()
    aligned = alignment.align_tokens(read_table(spark, location, "documents"), byte_level, pieces, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")

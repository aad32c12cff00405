"""Ready-made jobs over a folder of tables: each takes ``(spark, data_dir)``.

They apply an operator of this package with production settings to a whole
table. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import (
    copies,
    credentials,
    katz,
    langid,
    linerules,
    manifest,
    packing,
    phrases,
    prefixbpe,
    simhash,
    sitespread,
    tokenfiles,
    urlrules,
)
from beatgrid.session import fresh_folder

#: Sites that are left out of the corpus, and parts of them that stay.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in a fold by the checksum of its id; a null id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack_examples(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed(read_table(spark, data_dir, "documents"))


def prefix_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = prefixbpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    decoded = prefixbpe.decode_ids(encoded, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
    return prefixbpe.id_digests(decoded, len(ranks.splitlines())).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as flat token files, then read back with a checksum of each one's ids."""
    folder = fresh_folder(spark, "token_files")
    tokenfiles.write_token_files(read_table(spark, data_dir, "documents"), folder,
                                 tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def content_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of those with equal content stays."""
    return copies.group_copies(read_table(spark, data_dir, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept",
        F.col("content_sha256").alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies that it is in."""
    return simhash.near_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether enough of it passes the line rules."""
    return linerules.judge_lines(read_table(spark, data_dir, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.length("cleaned").cast("bigint").alias("cleaned_chars"))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its lines are boilerplate that many sources share, and the text without them."""
    cleaned = sitespread.drop_spread_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed",
                          F.length("cleaned").cast("bigint").alias("cleaned_chars"),
                          F.sha2("cleaned", 256).alias("cleaned_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    forms = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(F.col("doc.doc_id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed(forms), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents by a model that learned six sevenths of them."""
    scores = katz.score_texts(read_table(spark, data_dir, "documents"), ~in_fold(7, 2))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a network that learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    net, names = langid.fit(docs.where(~in_fold(3, 1)))
    return langid.predict(docs.select("doc_id", "text"), net, names).select(
        "doc.doc_id", "language", "probability").select(
        "doc_id", in_fold(3, 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules block or allow every page, and by which rule."""
    folder = fresh_folder(spark, "url_rules")
    urlrules.write_rules(spark.createDataFrame(URL_RULES, "rule string, verdict string"), folder)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urlrules.judge_urls(pages, folder).select("doc.page_id", "host", "path", "rule", "verdict")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, and whether a copy with some texts in lower case agrees with them."""
    docs = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))

    def leaf(text: Column) -> Column:
        return manifest.row_digest(*(text if c == "text" else F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))

    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                       leaf(F.when(altered, lowered).otherwise(F.col("text"))).alias("found"))
    return manifest.build_manifest(rows, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.folded(F.col("found"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words of every language."""
    return phrases.collocations(phrases.frequent_phrases(read_table(spark, data_dir, "documents")))

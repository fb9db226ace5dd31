"""Training-data jobs over the tables of a folder, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import bpe, importance, language, lines, mixing, packing, passages, quality, secrets, similarity, urls

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    ledger = quality.rule_ledger(read_documents(spark, folder))
    base = F.col("fail_bits").bitwiseAND(F.lit(quality.rule_bits(quality.POLICIES["base"]))) != 0
    return quality.apply_policy(ledger).withColumn("base_failed", base)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return urls.judge_urls(pages, URL_RULES, urls.train(urls.default_labels(spark)))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each known shape."""
    found = secrets.find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.KNOWN_SHAPES))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(secrets.spell_spans(known), 256).alias("base_sha256"), secrets.spell_spans(F.col("spans")).alias("spans"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language.train(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return packing.pack_documents(read_documents(spark, folder), bpe.vocabulary_path())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    coded = bpe.encode_documents(read_documents(spark, folder), bpe.vocabulary_path())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that link through 80 % of shared five-word shingles."""
    return similarity.similar_components(read_documents(spark, folder))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that nearly repeat an earlier one."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return lines.remove_repeated_lines(docs).select(
        "doc_id", "n_removed_lines", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte passages that stand elsewhere too."""
    return passages.remove_repeated_passages(read_documents(spark, folder)).drop("kept")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.draw_like_target(read_documents(spark, folder), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    sized = read_documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "passes")

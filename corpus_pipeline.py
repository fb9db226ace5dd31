"""Clean the documents of a crawl and pack them into training sequences.

Each stage works on everything that the one before it kept, and is written as
Parquet before the next one starts, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import bpe, language, lines, packing, secrets, similarity
from deskpulse.llm.scratch import Scratch

HAS_WORD = r"[^\x20\x09-\x0D]"
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; label those that had no label.

    If no document has a label, there is nothing to learn from: all with a letter stay, unlabelled.
    """
    trees = language.train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(language.HAS_LETTER))
    judged = language.identify_language(docs, trees)
    known = judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one; documents with nothing else go."""
    rest = lines.remove_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | F.col("text").rlike(HAS_WORD))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Rows with the same id are copies of one document, and one stays. Rows without an id
    can't be told apart by it, so they are not compared and all stay.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    first = similarity.similar_components(named).where(F.col("component_id") == F.col("doc_id")).select("doc_id")
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secrets.find_secrets(docs, spans_col="_spans")
    safe = found.withColumn("text", secrets.masked(F.col("text"), F.col("_spans")))
    return safe.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", remove_repeated_lines),
    ("similar_documents", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous = None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
        if previous:
            scratch.drop(previous)
        previous = name
    return docs

"""The training sample takes the documents with the smallest hashes of each language."""

from pyspark.sql import functions as F

from deskpulse.llm.language import training_sample


def test_sample_is_the_smallest_hashes_of_each_language(spark):
    lang = F.when(F.col("doc_id") % 50 == 0, "rare").when(F.col("doc_id") % 7 != 0, "common")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")).withColumn("lang", lang)
    hashed = docs.select("lang", "text", F.xxhash64("doc_id").alias("h")).where("lang IS NOT NULL").collect()
    want = {(r["lang"], r["text"]) for name in ("rare", "common")
            for r in sorted((r for r in hashed if r["lang"] == name), key=lambda r: r["h"])[:100]}
    got = training_sample(docs, per_language=100).collect()
    assert len(got) == len(want) == 160 and set(map(tuple, got)) == want

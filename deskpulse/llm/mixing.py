"""Mix sources to target shares: whole passes over each source and one exact cut.

Every document gets a random key from its id. Within its source, in key order, it
covers a stretch of the source's words. A source whose target is k times its size and
a rest takes every document k times, and once more the stretches up to that rest.

Rows are sorted by source and key into ranges, so a large source spreads over many
tasks. Words are added up within each range, and what earlier ranges hold of a range's
first source is one number a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.scratch import Scratch
from deskpulse.operators.sequence import with_dense_ids

WEIGHTS = (1, 2, 3)  # of the sources in order of their names, repeating
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null.

    Each word and the blanks around it become one letter, so no list of words is built. The word
    added at the end takes up the blanks of a text that has no other.
    """
    blank = r"[\x20\x09-\x0D]"
    marks = F.regexp_replace(F.concat(text, F.lit(" x")), rf"{blank}*+[^\x20\x09-\x0D]++{blank}*+", "x")
    return F.coalesce(F.length(marks) - 1, F.lit(0)).cast("long")


def source_targets(sized: DataFrame, percent: int = 100, weights: tuple[int, ...] = WEIGHTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Share ``percent`` of all sizes among the sources by weight.

    Returns source, source_size and target. A target stops at ``most_passes`` times its source's
    size; the excess goes to the others by weight, until none is above. Sources are weighed in
    order of their names, null last. The table of sources stays distributed: a round
    of sharing brings back two sums.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_dense_ids(sizes, ["source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = numbered.select("source", "source_size", weight.alias("weight"),
                              (F.col("source_size") * float(most_passes)).alias("most"))
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    per_weight, full = 0.0, None
    while True:
        above = F.col("most") < F.col("weight") * per_weight
        held = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if held[0] == full or not held[2]:
            break
        full, per_weight = held[0], max(0.0, wanted - (held[1] or 0.0)) / held[2]
    target = F.least("most", F.col("weight") * per_weight) if held[2] else F.col("most")
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(sized: DataFrame, id_col: str = "doc_id", seed: int = 2024, percent: int = 100,
                weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words the mix takes of every document.

    ``sized`` has an id, ``source`` and ``size`` (null: 0). Returns the id, source, size, source_size,
    target (its source's), passes (whole copies taken) and taken (words, copies counted). A source's
    taken words are its target rounded to a whole number; one document is cut where the last pass ends.
    Null is a source like others. Rows without an id share one key, and repeated rows are taken each.
    Nothing is taken of a source without words. Reruns take the same words.
    """
    spark = sized.sparkSession
    scratch = Scratch(spark, "mixing")
    rows = scratch.save(sized.select(
        F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key")), "sized")
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("id").asc_nulls_last(), F.col("size")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = (rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                .withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = scratch.save(in_order.withColumn("start", F.sum("size").over(before)), "placed")
    # Only the source that a range starts with can have words in earlier ranges: one row a range.
    held = placed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = held.select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.sum("size").over(earlier).alias("carried")).where("carried > 0")
    targets = source_targets(rows, percent, weights, most_passes).withColumnRenamed("source", "_of")
    whole = (placed.join(F.broadcast(carried), (F.col("range") == F.col("_range")) & F.col("source").eqNullSafe(F.col("_source")), "left")
             .join(targets, F.col("source").eqNullSafe(F.col("_of")), "left"))
    budget = F.round("target").cast("long")
    start = F.coalesce("start", F.lit(0)) + F.coalesce("carried", F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) div source_size")).otherwise(0).cast("long")
    rest = budget - F.col("passes") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return whole.withColumn("passes", passes).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "passes",
        (F.col("passes") * F.col("size") + part).cast("long").alias("taken"))

"""Tell the documents that a list of ids may name from those that it can't, where they stand.

Ids are hashed to the bits of a fixed number of words, which every task gets. So only texts that
are wanted, and a few that share their bits, need to be moved, however long the list is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits: 16 MB with their places


def split_by_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose id may be in the first column of ``ids``, and the rows whose id isn't.

    Rows without an id are in the second part.
    """
    word = lambda i: F.pmod(F.xxhash64(i), F.lit(WORDS))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(1), i), F.lit(64)).cast("int"))
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).where("id IS NOT NULL")
    marks = wanted.groupBy(word(F.col("id")).alias("_word")).agg(F.bit_or(bit(F.col("id"))).alias("_bits"))
    own, bits = F.col(f"doc.`{id_col}`"), F.col("mark._bits")
    marked = docs.alias("doc").join(F.broadcast(marks).alias("mark"), (word(own) == F.col("mark._word")) & own.isNotNull(), "left")
    hit: Column = F.coalesce(bits.bitwiseAND(bit(own)) != 0, F.lit(False))
    return marked.where(hit).select("doc.*"), marked.where(~hit).select("doc.*")

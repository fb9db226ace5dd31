"""Draw documents that resemble a target collection, by exact importance weights.

Runs of words fall into hashed buckets. A bucket's gain says how much more common
it is in the target than in the corpus. A document's weight is the mean gain of its
runs, and a random part that depends only on its id turns the highest scores into a
draw without replacement.

Weights come from bit planes: one plane holds one binary digit of a document's count
in every bucket, another one digit of every bucket's gain. The ones that two planes
share, counted and multiplied by both places, add up to the exact integer sum.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.scratch import Scratch, then_trimmed
from deskpulse.operators.sequence import with_dense_ids

BUCKETS = 10_000
GAIN_SCALE = 1000
LEAST_WORDS = 20
BLOCK = 64  # documents whose planes are held at once
SLICE = 1 << 22  # bytes of a text that are split into words at once

# Lower case for A-Z, and a space for every ASCII character but letters and digits.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def run_counts(text: str | None, longest: int = 1) -> tuple[int, Counter]:
    """Number of words of a text, and how often each run of 1 to ``longest`` words occurs."""
    data = (text or "").encode().translate(_WORD_BYTES)
    runs, words, at, before = Counter(), 0, 0, []
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        at, words = end, words + len(new)
        runs.update(new)
        joined = before + new
        for size in range(2, longest + 1):
            first = max(0, len(before) - size + 1)  # runs inside the last slice are counted
            runs.update(b" ".join(joined[i : i + size]) for i in range(first, len(joined) - size + 1))
        before = joined[len(joined) - longest + 1 :] if longest > 1 else []
    return words, runs


def bucket_counts(text: str | None, longest: int = 1) -> tuple[int, np.ndarray]:
    """Number of words, and the number of runs in each bucket."""
    words, runs = run_counts(text, longest)
    buckets = np.fromiter((zlib.crc32(run) % BUCKETS for run in runs), np.int64, len(runs))
    counts = np.zeros(BUCKETS, np.int64)
    np.add.at(counts, buckets, np.fromiter(runs.values(), np.int64, len(runs)))
    return words, counts


def planes(values: np.ndarray, digits: int) -> np.ndarray:
    """One plane for each of the lowest binary digits of ``values``: (..., digits, words of 64 bits)."""
    ones = (values[..., None, :] >> np.arange(digits)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(ones, axis=-1)
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)


class GainPlanes:
    """Signed gains as planes in two's complement: the highest place counts negative."""

    def __init__(self, gains: np.ndarray):
        digits = int(np.abs(gains).max()).bit_length() + 1
        self.planes = planes(gains, digits)
        self.places = 1 << np.arange(digits)
        self.places[-1] *= -1

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum of count times gain over all buckets, for each row of ``counts``."""
        total = np.zeros(len(counts), np.int64)
        for digit in range(int(counts.max(initial=0)).bit_length()):
            plane = planes(counts >> digit, 1)
            shared = np.bitwise_count(plane & self.planes).sum(axis=-1, dtype=np.int64)
            total += (shared @ self.places) << digit
        return total


def corpus_counts(docs: DataFrame, text_col: str = "text", longest: int = 1) -> np.ndarray:
    """Runs of all texts in each bucket; a task passes on one row for each bucket it met."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += bucket_counts(text, longest)[1]
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    parts = docs.select(docs[text_col].alias("text")).mapInPandas(lambda b: then_trimmed(run(b)), "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of each bucket's share in the target over its share in the corpus."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    ratio = [((t + 1) * (s_all + BUCKETS)) / ((s + 1) * (t_all + BUCKETS)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(GAIN_SCALE * math.log(r)) for r in ratio], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    longest: int = 1) -> DataFrame:
    """Each row's id, n_words, n_features (its runs) and weight (floor of their mean gain, 0 without runs)."""
    known = GainPlanes(gains)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.iloc[at : at + BLOCK]
                words, counts = zip(*[bucket_counts(text, longest) for text in block["text"]])
                counts = np.stack(counts)
                n = counts.sum(axis=1)
                yield pd.DataFrame({"id": block["id"].array, "n_words": words, "n_features": n,
                                    "weight": known.sums(counts) // np.maximum(n, 1)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].cast("string").alias("id"), docs[text_col].alias("text"))
    weighed = rows.mapInPandas(lambda b: then_trimmed(run(b)), "id string, n_words long, n_features long, weight long")
    return weighed.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, seed: str = "2024",
                     id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with LEAST_WORDS words or more, the likelier the more
    they resemble the texts of ``target``.

    Returns every row's id, n_words, n_features, weight, score and rank: 1, 2, 3 ... by falling
    score, then rising id, and null if not drawn. Null and blank texts have no runs and weight 0.
    Rows without an id share one random part; repeated rows are weighed and ranked each. An
    empty target or corpus gives every bucket its plain smoothed gain. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "importance")
    gains = bucket_gains(corpus_counts(docs, text_col, longest), corpus_counts(target, text_col, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    spread = F.floor(-GAIN_SCALE * F.log(-F.log(chance)))
    weighed = weigh_documents(docs, gains, id_col, text_col, longest)
    scored = scratch.save(weighed.withColumn("score", F.col("weight") + spread), "scored")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = with_dense_ids(scored.where(long_enough), [F.col("score").desc(), F.col(id_col).asc_nulls_last()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))

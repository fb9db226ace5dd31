"""Mine hard negatives: rows of another label that lie close to an anchor, yet not as
close as the positive they are paired with.

Anchors are taken in blocks of bounded size. Every task holds the block and passes its
rows by it once, so the rows are never shuffled, and only each task's best rows leave it.

Scores are exact integers. Components are shifted to start at 0, and those of several rows
share one wide integer, each in a field that no sum can overflow. One multiplication
by an anchor's component then serves all of them, and the fields of the sum are the scores.
Integers of up to 53 bits are exact in doubles, for which one matrix product does all
multiplications of a batch; wider ones are Python's own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.scratch import Scratch, then_trimmed

SCALE = 256
ANCHORS = 4096  # mean number of anchors in a block
ROWS = 1024  # rows whose scores are held at once
DOUBLE_BITS = 51  # two less than doubles hold, for the terms that undo the shifts
WIDE_FIELDS = 8  # rows that share one of Python's integers
LONG = 2**63 - 1


def whole_components(vectors: list[np.ndarray]) -> np.ndarray:
    """floor(SCALE * x) of every component, one row a vector; shorter vectors end in zeros."""
    longest = max(map(len, vectors), default=0)
    parts = np.zeros((len(vectors), longest))
    for i, vector in enumerate(vectors):
        parts[i, : len(vector)] = vector
    if np.abs(parts).max(initial=0) < 2.0**40:
        return np.floor(parts * SCALE)
    exact = [[math.floor(Fraction(x) * SCALE) for x in row] for row in parts.tolist()]
    return np.array(exact, object).reshape(parts.shape)


def _padded(parts: np.ndarray, rows: int, columns: int) -> np.ndarray:
    out = np.zeros((rows, columns), parts.dtype)
    out[: parts.shape[0], : parts.shape[1]] = parts
    return out


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row, from products with packed rows.

    Results beyond a long are held at its ends.
    """
    size = max(anchors.shape[1], rows.shape[1])
    anchors, rows = [_padded(m, len(m), size) for m in (anchors, rows)]
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = anchors.min(), rows.min()
    shifted_a, shifted_r = anchors - low_a, rows - low_r
    peak_a, peak_r = [max(int(abs(m).max()), int(shifted.max())) for m, shifted in ((anchors, shifted_a), (rows, shifted_r))]
    field = (size * peak_a * peak_r).bit_length()
    fields = DOUBLE_BITS // max(1, field)
    if not fields or object in (anchors.dtype, rows.dtype):
        fields = WIDE_FIELDS
        shifted_a, shifted_r = [np.array([[int(x) for x in row] for row in m], object) for m in (shifted_a, shifted_r)]
        low_a, low_r = int(low_a), int(low_r)
    fields = min(fields, len(rows))
    groups = -(-len(rows) // fields)
    spread = _padded(shifted_r, fields * groups, size).reshape(fields, groups, size)
    packed = spread[0]
    for place in range(1, fields):
        packed = packed + spread[place] * 2 ** (field * place)
    rest, parts = shifted_a @ packed.T, []
    for _ in range(fields - 1):
        above = rest // 2**field
        parts.append(rest - above * 2**field)
        rest = above
    sums = np.concatenate([*parts, rest], axis=1)[:, : len(rows)]
    scores = sums + low_r * shifted_a.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :]
    return np.clip(scores, -LONG, LONG).astype(np.int64) if scores.dtype == object else scores.astype(np.int64)


class BestRows:
    """The best rows of each query within its bounds, by falling score, then rising id."""

    def __init__(self, lowest: np.ndarray, count: int):
        self.count, self.least = count, lowest.copy()
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        query, score, row_id = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, -score, query))
        query, score, row_id = query[order], score[order], row_id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.count
        self.query, self.score, self.id = query[kept], score[kept], row_id[kept]
        last = place == self.count - 1
        self.least[query[last]] = score[last]  # a row must reach this to enter


def best_in_task(batches: Iterator[pd.DataFrame], block: dict[str, np.ndarray], lowest: np.ndarray, highest: np.ndarray,
                 same_label: bool, count: int) -> Iterator[pd.DataFrame]:
    """The task's best ``count`` rows for each anchor of the block and each of its pairs of bounds.

    ``lowest`` and ``highest`` have a row for each anchor and a column for each pair of bounds.
    """
    slots = lowest.shape[1]
    best = BestRows(lowest.ravel(), count)
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.iloc[at : at + ROWS]
            ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
            scores = packed_scores(block["parts"], whole_components(list(part["vector"])))
            fits = (block["label"][:, None] == labels) == same_label
            fits &= block["id"][:, None] != ids
            for slot in range(slots):
                least = best.least[slot::slots, None]
                anchor, row = np.nonzero(fits & (scores >= least) & (scores <= highest[:, slot, None]))
                if len(anchor):
                    best.add(anchor * slots + slot, scores[anchor, row], ids[row])
    yield pd.DataFrame({"query": best.query, "score": best.score, "id": best.id})


def _best(rows: DataFrame, block: dict[str, np.ndarray], lowest: np.ndarray, highest: np.ndarray, same_label: bool, count: int) -> DataFrame:
    found = rows.mapInPandas(lambda batches: then_trimmed(best_in_task(batches, block, lowest, highest, same_label, count)),
                             "query long, score long, id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        margin: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of its own label, the nearest rows of other labels
    that score ``margin`` percent of that positive.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Scores are inner
    products of floor(SCALE * x); higher ones come first, ties by smaller id. Rows without an id,
    label or vector, or with a null or non-finite component, take no part. Of rows that share an id, the one with the
    smallest label, then vector, counts. Shorter vectors are compared as if they ended in zeros. An
    anchor without a positive, and a positive without a negative, have no rows. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "negatives")
    id_, vector, label = vectors[id_col], vectors[vector_col].cast("array<double>"), vectors[label_col].cast("long")
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(id_.cast("long").alias("id"), label.alias("label"), vectors[vector_col].alias("vector"), is_anchor.alias("is_anchor"))
            .where(id_.isNotNull() & label.isNotNull() & vector.isNotNull() & ~unfit)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")))
    rows = scratch.save(rows.select("id", "row.*"), "rows")
    anchors = rows.where("is_anchor")
    blocks = max(1, -(-anchors.count() // ANCHORS))
    low, high = margin
    found = []
    for number in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "label", "vector").toPandas()
        block = {"id": held["id"].to_numpy(np.int64), "label": held["label"].to_numpy(np.int64), "parts": whole_components(list(held["vector"]))}
        any_score = np.full((len(held), 1), LONG)
        near = _best(rows, block, -any_score, any_score, True, positives).toPandas()  # a few rows an anchor
        score, positive = (np.zeros((len(held), positives), np.int64) for _ in range(2))
        lowest, highest = np.full(score.shape, LONG), np.full(score.shape, -LONG)  # nothing fits without a positive
        for query, rank, row_id, points in near[["query", "rank", "id", "score"]].itertuples(index=False):
            at = query, rank - 1
            score[at], positive[at] = points, row_id
            lowest[at], highest[at] = -(-low * int(points) // 100), high * int(points) // 100
        pairs = vectors.sparkSession.createDataFrame(pd.DataFrame({
            "query": np.arange(score.size), "anchor_id": np.repeat(block["id"], positives),
            "positive_id": positive.ravel(), "positive_score": score.ravel()}), "query long, anchor_id long, positive_id long, positive_score long")
        hard = _best(rows, block, lowest, highest, False, negatives).join(F.broadcast(pairs), "query")  # at most ANCHORS * positives pairs
        found.append(scratch.save(hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score")), f"block{number}"))
    paths = [f"{scratch.folder}/{name}" for name in scratch.names if name != "rows"]
    return vectors.sparkSession.read.schema(found[0].schema).parquet(*paths)

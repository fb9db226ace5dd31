"""Exact Jaccard similarity join of texts on their distinct five-word shingles.

Each text becomes a point of group counts: its shingles are hashed into GROUPS
groups and counted. Two texts share at most the sum of the smaller counts, so a
tree of boxes over such points rules out most pairs without looking at shingles;
what survives is verified on the texts.

Boxes over coarse counts alone overlap too much to search a whole corpus, so the
top of the tree splits on single shingles: two texts over the threshold share one
of the first few shingles of each in any fixed order, and a leaf holds the texts
that have one such shingle. With common shingles last in that order, leaves stay
small. In each leaf all texts are first compared with its most connected one,
which joins groups of near copies in a number of steps linear in their size; the
tree then searches only pairs that are still in different components.

All links lie inside components. To count them, the tree searches every component
once more, in pairs of blocks if it is large, and only counts per text leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.hits import split_by_ids
from deskpulse.llm.scratch import Scratch, then_trimmed
from deskpulse.llm.words import mix, shingle_set
from deskpulse.operators.graph import component_roots

SHINGLE_WORDS = 5
GROUPS = 512
FAN_OUT = 16
LEAF_ROWS = 20_000  # a larger leaf is searched in pairs of blocks of about this size
BUNDLE_ROWS = 5_000  # small leaves are searched together, about so many rows at a time
COUNT_ROWS = 2_000  # a larger component is counted in pairs of blocks of about this size
# Shares 4/5 of the union: 100 * common >= 80 * (a + b - common), so 9 * common >= 4 * (a + b)
_COMMON, _SIZES = 9, 4


def linked(common: np.ndarray | Column, sizes: np.ndarray | Column) -> np.ndarray | Column:
    """Whether ``common`` shingles reach the threshold for two sets of ``sizes`` in total."""
    return _COMMON * common >= _SIZES * sizes


def common_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    """Shingles in about a two-thousandth of all texts or more, rarest first.

    Their number is bounded by 2000 mean set sizes at any scale. They only order the
    search; its result does not depend on them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            found, n = np.unique(np.concatenate([shingle_set(t) for t in batch["text"]]), return_counts=True)
            often = n >= 4
            yield pd.DataFrame({"shingle": found[often].view(np.int64), "n": n[often]})

    counts = (docs.select(docs[text_col].alias("text")).mapInPandas(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    often = counts.where(F.col("n") >= max(16, docs.count() / 2000)).toPandas()
    return often.sort_values(["n", "shingle"])["shingle"].to_numpy(np.int64).view(np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """One byte a group where that is enough, else four."""
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else "<u4").tobytes()


def unpack_counts(points: pd.Series) -> np.ndarray:
    """A row of group counts for each packed point."""
    wide = {len(p) for p in points} - {GROUPS}
    if not wide:
        return np.frombuffer(b"".join(points), np.uint8).reshape(-1, GROUPS)
    return np.stack([np.frombuffer(p, np.uint8 if len(p) == GROUPS else "<u4").astype(np.uint32) for p in points])


def search_prefix(shingles: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The first shingles of a set, enough to meet every partner over the threshold.

    A partner shares at least 4/5 of the set, so one of any fifth plus one. ``common``
    is sorted and ``ranks`` has each one's place; all others come before them.
    """
    rank = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, ranks[at], 0)
    return shingles[np.lexsort((shingles, rank))[: len(shingles) // 5 + 1]]


def count_points(docs: DataFrame, common: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_id, point, prefix) of every text; equal sets have equal set_id."""
    order = np.argsort(common)
    common, ranks = common[order], order + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            rows = []
            for row, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, SHINGLE_WORDS)
                point = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                rows.append((row, len(shingles), int(mix(shingles).sum().view(np.int64)), pack_counts(point),
                             search_prefix(shingles, common, ranks).view(np.int64) if len(shingles) else []))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_id", "point", "prefix"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        run, f"id {kind}, n_shingles long, set_id long, point binary, prefix array<long>")


class CountTree:
    """Packed tree over points of group counts; every box keeps its largest counts and least size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FAN_OUT:
            points, sizes = self.levels[-1]
            cuts = np.arange(0, len(sizes), FAN_OUT)
            self.levels.append((np.maximum.reduceat(points, cuts), np.minimum.reduceat(sizes, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Rows whose summed coordinate minima with the point could reach the threshold."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in reversed(range(len(self.levels))):
            points, sizes = self.levels[depth]
            at = at[at < len(sizes)]
            at = at[linked(np.minimum(points[at], point).sum(axis=1, dtype=np.int64), sizes[at] + size)]
            if depth:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return self.order[at]


def _leaf_pairs(bundle: pd.DataFrame) -> pd.DataFrame:
    """Possible links between different components in each leaf, or between two of its blocks."""
    bundle = bundle.sort_values(["key", "first", "last"], ignore_index=True)
    points, sizes = unpack_counts(bundle["point"]), bundle["n_shingles"].to_numpy()
    own, names, block = (bundle[c].to_numpy() for c in ("component", "node", "block"))
    leaf = bundle[["key", "first", "last"]].to_numpy()
    cuts = np.flatnonzero(np.append(True, (leaf[1:] != leaf[:-1]).any(axis=1)))
    found = []
    for start, end in zip(cuts, np.append(cuts[1:], len(bundle))):
        first, last = leaf[start, 1:]
        rows = np.arange(start, end)
        inside = rows[block[start:end] == last]
        tree = CountTree(points[inside], sizes[inside])
        for i in rows[block[start:end] == first]:
            near = inside[tree.search(points[i], sizes[i])]
            near = near[(own[near] != own[i]) & ((names[near] > names[i]) | (first != last))]
            found += [(min(names[i], names[j]), max(names[i], names[j])) for j in near]
    return pd.DataFrame(found, columns=["a", "b"]).drop_duplicates()


def shingle_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, one for each shingle that stands in two sets or more."""
    flat = np.concatenate(sets)
    _, column, n = np.unique(flat, return_inverse=True, return_counts=True)
    shared = n > 1
    column = np.where(shared[column], (np.cumsum(shared) - 1)[column], -1)
    bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    ends = np.cumsum([len(x) for x in sets])
    for row, start, end in zip(bits, np.append(0, ends), ends):
        own = column[start:end][column[start:end] >= 0]
        np.bitwise_or.at(row, own >> 6, np.uint64(1) << (own & 63).astype(np.uint64))
    return bits


def _link_counts(bundle: pd.DataFrame) -> pd.DataFrame:
    """Links of each text within its component, or between two of the component's blocks."""
    bundle = bundle.drop_duplicates(["first", "last", "node"]).sort_values(["component", "first", "last"], ignore_index=True)
    part = bundle[["component", "first", "last"]].to_numpy()
    cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]).any(axis=1)))
    n_links = np.zeros(len(bundle), np.int64)
    for start, end in zip(cuts, np.append(cuts[1:], len(bundle))):
        first, last = part[start, 1:]
        sets = [x.view(np.uint64) for x in bundle["shingles"].iloc[start:end]]
        sizes, block = np.array([len(x) for x in sets]), bundle["block"].to_numpy()[start:end]
        points = np.stack([np.bincount((x % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for x in sets])
        points = points.astype(np.uint8 if points.max() < 256 else np.uint32)
        bits, inside = shingle_bits(sets), np.flatnonzero(block == last)
        tree = CountTree(points[inside], sizes[inside])
        for i in np.flatnonzero(block == first):
            near = inside[tree.search(points[i], sizes[i])]
            near = near[(near > i) | (first != last)]
            common = np.bitwise_count(bits[near] & bits[i]).sum(axis=1, dtype=np.int64)
            near = near[linked(common, sizes[near] + sizes[i])]
            n_links[start + near] += 1
            n_links[start + i] += len(near)
    return pd.DataFrame({"node": bundle["node"], "n_links": n_links})


def count_links(docs: DataFrame, roots: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(node, n_links) of every text in a component of several; ``roots`` is as from component_roots.

    A component of n texts takes up to n * n / 2 comparisons, and its shingles are sent
    once for each COUNT_ROWS texts in it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            yield pd.DataFrame({"node": batch["id"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})

    sizes = roots.groupBy("component").agg((F.count("*") + 1).alias("rows"))
    members = roots.unionByName(sizes.select(F.col("component").alias("node"), "component")).join(sizes, "component")
    blocks = F.ceil(F.col("rows") / COUNT_ROWS).cast("int")
    ids = members.select(F.col("node").alias("id"))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = split_by_ids(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), ids, "id")[0]
    dealt = (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("last", F.greatest("block", "other")))
    bundles = max(1, dealt.count() // COUNT_ROWS)
    dealt = dealt.withColumn("bundle", F.pmod(F.xxhash64("component", "first", "last"), F.lit(bundles))).drop("rows", "other")
    return (texts.mapInPandas(run, f"node {kind}, shingles array<long>").join(dealt, "node")
            .groupBy("bundle").applyInPandas(_link_counts, f"node {kind}, n_links long")
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The (a, b) pairs of ids whose whole texts reach the threshold. ``pairs`` is a written table."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = split_by_ids(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), ids, "id")[0].hint("merge")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = lru_cache(maxsize=64)(shingle_set)  # rows arrive sorted by b
        for batch in then_trimmed(batches):
            keep = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                x, y = shingles(x), shingles(y)
                keep.append(bool(linked(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y))))
            yield batch.loc[keep, ["a", "b"]]

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    kind = docs.schema[id_col].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, f"a {kind}, b {kind}")


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join texts that share 80 % of their shingles, and follow the links.

    Returns id_col, n_shingles, component_id (smallest id reachable, itself included)
    and n_links, the number of other sets of shingles that the text's set links to.
    Texts without words have no shingles and no links. Repeated rows come out each; ids must be unique to a text.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similarity")
    points = scratch.save(count_points(docs, common_shingles(docs, text_col), id_col, text_col), "points")
    sized = points.where(F.col("n_shingles") > 0)

    # Texts with equal sets are one node, named by their smallest id.
    nodes = scratch.save(sized.groupBy("set_id").agg(
        F.min("id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "point", "prefix")]), "nodes")
    keys = nodes.select("node", "n_shingles", F.explode("prefix").alias("key"))
    # Leaves with the same members are searched once.
    leaves = (keys.groupBy("key").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("node")).alias("who")).where("rows > 1")
              .groupBy("rows", "who").agg(F.min("key").alias("key")).select("key", "rows"))
    members = scratch.save(keys.join(leaves, "key"), "members")

    # First the most connected member of each leaf with all others ...
    degree = members.groupBy("node").agg(F.count("*").alias("degree"))
    centre = members.join(degree, "node").groupBy("key").agg(F.max(F.struct("degree", "node", "n_shingles")).alias("centre"))
    own, other = F.col("n_shingles"), F.col("centre.n_shingles")
    stars = (members.join(centre, "key").where((F.col("node") != F.col("centre.node")) & linked(F.least(own, other), own + other))
             .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    sides = [nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("point").alias(f"point_{s}")) for s in "ab"]
    stars = scratch.save(_bounded(stars.join(sides[0], "a").join(sides[1], "b")), "stars")
    links = scratch.save(verified(stars, docs, id_col, text_col), "star_links")

    # ... then what the tree leaves possible between different components.
    roots = component_roots(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labelled = members.join(roots, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("rows") / LEAF_ROWS).cast("int")
    open_leaves = scratch.save(labelled.join(split.select("key"), "key").join(nodes.select("node", "point"), "node")
                   .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                   .withColumn("first", F.least("block", "other")).withColumn("last", F.greatest("block", "other"))
                   .drop("rows", "other"), "open_leaves")
    kind = docs.schema[id_col].dataType.simpleString()
    bundles = max(1, open_leaves.select("key").count() // BUNDLE_ROWS)
    bundle = F.pmod(F.xxhash64("key", "first", "last"), F.lit(bundles))
    rest = open_leaves.groupBy(bundle.alias("bundle")).applyInPandas(_leaf_pairs, f"a {kind}, b {kind}").distinct()
    rest = scratch.save(verified(scratch.save(rest, "near"), docs, id_col, text_col), "tree_links")

    links = links.unionByName(rest)
    roots = component_roots(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    roots = scratch.save(roots, "roots")
    n_links = scratch.save(count_links(docs, roots, id_col, text_col), "n_links")
    found = nodes.select("set_id", "node").join(roots, "node", "left").join(n_links, "node", "left")
    out = points.select("id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    out = scratch.save(out, "components")
    scratch.drop(*[name for name in scratch.names if name != "components"])
    return out


def _bounded(pairs: DataFrame) -> DataFrame:
    """Pairs whose summed coordinate minima could reach the threshold."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            if len(batch):
                p, q = (unpack_counts(batch[c]) for c in ("point_a", "point_b"))
                keep = linked(np.minimum(p, q).sum(axis=1, dtype=np.int64), (batch["n_a"] + batch["n_b"]).to_numpy())
                yield batch.loc[keep, ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "n_a", "n_b", "point_a", "point_b").mapInPandas(run, f"a {kind}, b {kind}")

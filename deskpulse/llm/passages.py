"""Remove every stretch of bytes that also stands elsewhere in the corpus.

A window of WINDOW bytes is repeated if the same bytes start at any other place.
Comparing all windows would move one row per byte, so windows are grouped first:
each takes as its anchor the stretch of ANCHOR bytes inside it with the smallest
hash, leftmost among equals. Equal windows have equal anchors at the same distance,
and neighbouring windows mostly share theirs, which leaves one row for a run of
about fifty windows.

A run whose anchor occurs once holds no repeated window. A run that occurs again as
a whole holds nothing else. Only for the rest, at the edges of repeated passages,
are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.scratch import Scratch
from deskpulse.llm.words import stretch_hashes

WINDOW = 200
ANCHOR = 96


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor hash, hash of the whole run) of every run."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    data = np.frombuffer(data, np.uint8)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = stretch_hashes(data, at, at + ANCHOR)
    # upper half of the hash, then the place
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    place = (_smallest_within(ranked, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(place)), len(place) - 1)
    first = np.append(0, last[:-1] + 1)
    anchor = place[last]
    # the anchor's distance from the start tells apart equal bytes with different anchors
    whole = stretch_hashes(data, first, last + WINDOW) + (anchor - first).astype(np.uint64)
    return first, last, hashes[anchor], whole


def _runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                found = [anchored_runs(text.encode()) for text in rows["text"]]
                first, last, anchor, whole = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), [len(x[0]) for x in found]), "first": first,
                                    "last": last, "anchor": anchor.view(np.int64), "whole": whole.view(np.int64)})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"id {kind}, first int, last int, anchor long, whole long")


def _windows(docs: DataFrame) -> DataFrame:
    """(id, start, window): hash of each window in the runs listed for a document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                data = np.frombuffer(text.encode(), np.uint8)
                start = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
                yield pd.DataFrame({"id": row, "start": start, "window": stretch_hashes(data, start, start + WINDOW).view(np.int64)})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "runs").mapInPandas(run, f"id {kind}, start int, window long")


def without_repeats(text: str, first: np.ndarray, last: np.ndarray) -> tuple[int, int, int, bytes]:
    """(bytes, bytes removed, removed stretches, what is left) given runs of repeated windows."""
    data = np.frombuffer(text.encode(), np.uint8)
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last + WINDOW, -1)
    gone = np.cumsum(steps[:-1]) > 0
    stretches = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) if len(gone) else 0
    return len(data), int(gone.sum()), stretches, data[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a window that also starts elsewhere, all copies included.

    Returns id_col, n_bytes, n_removed, n_spans, kept (binary, since a cut may fall
    inside a character) and kept_sha256, one row per input row. Null texts count as
    empty. Ids must be unique; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    runs = scratch.save(_runs(texts), "runs")
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    shared = scratch.save(runs.join(again.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor"), "shared")
    scratch.drop("runs")
    kinds = shared.groupBy("anchor", "whole", "mixed").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("one"))
    kinds = scratch.save(kinds, "kinds")
    complete = shared.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("id", "first", "last")

    edges = kinds.where("mixed").select("one.*").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = scratch.save(_windows(texts.join(edges, "id")), "windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.join(twice, "window").select("id", F.col("start").alias("first"), F.col("start").alias("last"))
    found = complete.unionByName(single).groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list(F.col("last")).alias("last"))
    found = scratch.save(found, "found")
    scratch.drop("shared", "kinds", "windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for row, text, first, last in batch.iloc[at : at + 500][["id", "text", "first", "last"]].itertuples(index=False):
                    first, last = (none, none) if first is None else (first.astype(np.int64), last.astype(np.int64))
                    rows.append((row, *without_repeats(text, first, last)))
                out = pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])
                yield out.assign(kept_sha256=[hashlib.sha256(kept).hexdigest() for kept in out["kept"]])

    kind = docs.schema[id_col].dataType.simpleString()
    marked = texts.join(found, "id", "left").select("id", "text", "first", "last")
    return marked.mapInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumnRenamed("id", id_col)

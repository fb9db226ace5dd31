"""Remove lines that repeat an earlier line exactly or up to one word.

Two lines are within one edit (a word inserted, deleted or replaced) exactly if
they are equal after deleting at most one word from each at the same place. So each
line emits the hashes of all its variants with one word deleted, equal variants meet
in an aggregation, and only the earliest line of each is kept as a partner: groups
of any size stay linear. Hits are verified on the words.

Most lines have no near line at all. One edit leaves the first or the second half
of a line untouched, so only lines that share a half with a different line emit
variants.

Short lines, such as headings, differ in one word and still say different things, so
an edit counts only where enough of the line stays equal. Exact copies go at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.hits import split_by_ids
from deskpulse.llm.scratch import Scratch, then_trimmed
from deskpulse.llm.words import LOWER, deletion_hashes, sequence_hashes, word_bounds, stretch_hashes

LEAST_WORDS = 5  # of both lines, for an edit to count ...
LEAST_CHARACTERS = 20  # ... or of the words that stay equal, for long words and scripts without spaces


def _hashed(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, A-Z lower-cased, each line's first word and end, and the
    characters before each word and in all, white space left out."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    starts, ends = word_bounds(data)
    breaks = np.searchsorted(starts, np.flatnonzero(data == 10))
    begun = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # characters, by their first bytes
    characters = np.append(0, np.cumsum(begun[ends] - begun[starts]))
    return stretch_hashes(data, starts, ends), np.append(0, breaks), np.append(breaks, len(starts)), characters


def line_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line, whole, halves) of every line with a word.

    ``halves`` hashes the first and last half of the words, rounded down and up, so that
    lines of n and n + 1 words can meet. It is null for lines too short for an edit.
    """

    def keys(text: str) -> tuple[np.ndarray, ...]:
        hashes, first, last, characters = _hashed(text)
        line = np.flatnonzero(last > first)
        first, last = first[line], last[line]
        long = (last - first >= LEAST_WORDS) | (characters[last] - characters[first] >= LEAST_CHARACTERS)
        found = [line, long, sequence_hashes(hashes, first, last).view(np.int64)]
        for half in (np.maximum((last - first) // 2, 1), (last - first + 1) // 2):
            found += [sequence_hashes(hashes, first, first + half).view(np.int64), ~sequence_hashes(hashes, last - half, last).view(np.int64)]
        return tuple(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                found = [keys(text) for text in rows["text"]]
                line, long, whole, *halves = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), [len(x[0]) for x in found]), "line": line,
                                    "long": long, "whole": whole, **{f"half_{k}": x for k, x in enumerate(halves)}})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).dropna()
    halves = [f"half_{k}" for k in range(4)]
    found = rows.mapInPandas(run, f"id {kind}, line int, long boolean, whole long, " + ", ".join(f"{h} long" for h in halves))
    return found.select("id", "line", "whole", F.when(F.col("long"), F.array(*halves)).alias("halves"))


def line_variants(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line, text, slots, variants): the chosen lines, with the hash of the line itself at
    slot 0 and of the line without its first, second, ... word at slots 1, 2, ...

    Variants that leave too little for an edit to count are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in then_trimmed(batches):
            rows = []
            for row, text, lines in zip(batch["id"], batch["text"], batch["lines"]):
                hashes, first, last, characters = _hashed(text)
                texts = text.split("\n")
                for line in lines:
                    words = hashes[first[line] : last[line]]
                    whole = sequence_hashes(words, np.array([0]), np.array([len(words)]))
                    variants = np.append(whole, deletion_hashes(words)).view(np.int64)
                    sizes = np.append(0, np.diff(characters[first[line] : last[line] + 1]))  # the whole line loses nothing
                    left = characters[last[line]] - characters[first[line]] - sizes
                    slots = np.flatnonzero((len(words) >= LEAST_WORDS) | (left >= LEAST_CHARACTERS))
                    rows.append((row, line, texts[line], slots, variants[slots]))
            yield pd.DataFrame(rows, columns=["id", "line", "text", "slots", "variants"])

    lines = chosen.groupBy("id").agg(F.collect_set("line").alias("lines"))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).dropna()
    rows = split_by_ids(texts, chosen, "id")[0].join(lines.hint("merge"), "id")
    return rows.select("id", "text", "lines").mapInPandas(run, f"id {kind}, line int, text string, slots array<int>, variants array<long>")


def within_one_word(a: str, b: str) -> bool:
    """Whether one word inserted, deleted or replaced turns one line into the other."""
    a, b = (x.encode().lower().split() for x in (a, b))
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _all_within_one_word(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_one_word(x, y) for x, y in zip(a, b)], dtype=bool)


def _without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    def rest(text, lines):
        if text is None:
            return None
        gone = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    for text, lines in then_trimmed(batches):
        yield pd.Series([rest(*x) for x in zip(text, lines)], dtype=object)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          removed_col: str = "n_removed_lines") -> DataFrame:
    """Drop every line that equals an earlier one or is within one word of it, and count them.

    An earlier line counts even if it goes itself, so of a chain of lines, each within a word of
    the one before, only the first stays. Earlier means a smaller id, or the same document further up; upper and lower case
    of A-Z and the white space between words do not count. A line that differs in a word
    goes only if both lines have LEAST_WORDS words or the words they share have
    LEAST_CHARACTERS characters. Lines without a word stay. All rows and columns are kept, an existing
    ``removed_col`` is replaced, and null texts stay null. Rows with a null id are left
    as they are. Rows with the same id are taken for copies of one document.
    """
    near_equal = F.pandas_udf(_all_within_one_word, "boolean")
    # as if nondeterministic, so that a filter on the result does not cut every text again
    without_lines = F.pandas_udf(_without_lines, "string").asNondeterministic()
    scratch = Scratch(docs.sparkSession, "lines")
    lines = scratch.save(line_keys(docs, id_col, text_col), "lines")
    place = F.struct("id", "line")
    distinct = scratch.save(lines.groupBy("whole").agg(F.min(place).alias("first"), F.first("halves").alias("halves")), "distinct")

    halves = distinct.select("whole", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low <> high")
    chosen = halves.join(shared.select("half"), "half", "left_semi").select("whole").distinct()
    chosen = scratch.save(distinct.join(chosen, "whole").select("first.*"), "chosen")
    variants = scratch.save(line_variants(docs, chosen, id_col, text_col), "variants")

    each = (variants.select(place.alias("place"), F.explode(F.arrays_zip("slots", "variants")).alias("each"))
            .select("place", F.col("each.slots").alias("slot"), F.col("each.variants").alias("variant")))
    by_slot = each.groupBy("variant", "slot").agg(F.min("place").alias("slot_first"), F.max("place").alias("slot_last"))
    by_variant = by_slot.groupBy("variant").agg(
        F.min("slot_first").alias("any_first"), F.max("slot_last").alias("any_last"),
        F.min(F.when(F.col("slot") == 0, F.col("slot_first"))).alias("whole_first")).where("any_first <> any_last")
    met = each.join(by_variant, "variant").join(by_slot.drop("slot_last"), ["variant", "slot"])
    # A whole line meets every line that loses one word to become it; a shortened line
    # meets such whole lines, and lines shortened at the same place.
    partner = F.when(F.col("slot") == 0, F.col("any_first")).otherwise(F.least("slot_first", "whole_first"))
    near = met.withColumn("partner", partner).where("partner < place").groupBy("place").agg(F.min("partner").alias("partner"))
    texts = variants.select(place.alias("place"), "text")
    near = (near.join(texts, "place").join(texts.select(F.col("place").alias("partner"), F.col("text").alias("earlier")), "partner")
            .where(near_equal("text", "earlier")).select("place.*"))

    repeats = lines.join(distinct.select("whole", "first"), "whole").where(place != F.col("first")).select("id", "line")
    gone = scratch.save(repeats.unionByName(near).groupBy("id").agg(F.collect_set("line").alias("lines")), "gone")
    scratch.drop("lines", "distinct", "chosen", "variants")
    hit, untouched = split_by_ids(docs, gone, id_col)
    joined = hit.alias("doc").join(gone.alias("gone").hint("merge"), F.col(f"doc.`{id_col}`") == F.col("gone.id"), "left")
    numbers, text = F.col("gone.lines"), F.col(f"doc.`{text_col}`")
    cut = {text_col: F.when(numbers.isNull(), text).otherwise(without_lines(F.when(numbers.isNotNull(), text), numbers))}  # others stay out of Python
    kept = [cut.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != removed_col]
    cut = joined.select(*kept, F.coalesce(F.array_size(numbers), F.lit(0)).cast("long").alias(removed_col))
    return cut.unionByName(untouched.withColumn(removed_col, F.lit(0).cast("long")).select(cut.columns))

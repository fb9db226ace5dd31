"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes deep. A byte is coded
in the longest context that has seen it; every context that has not charges an
escape. Counts are frozen after training, so the code length of a text under a
language is a sum of table entries, and the language that codes the text in the
fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.scratch import then_trimmed

TRAINING_DOCUMENTS = 500  # per language, chosen by a hash of their id
SAMPLE_PARTS = 64
UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"


def training_sample(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(lang, text) of at most ``per_language`` documents of each non-null language.

    A common language is ranked in SAMPLE_PARTS parts first, so that the task that makes the final choice gets
    a bounded number of ids, however many tasks read the documents.
    """
    ids = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, lang_col)
    chosen = ids.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(SAMPLE_PARTS)))
    for group in ([lang_col, "_part"], [lang_col]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(id_col), id_col)
        chosen = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
    # broadcast: at most per_language ids for each language
    return (labelled.join(F.broadcast(chosen.select(id_col).distinct()), id_col, "left_semi")
            .where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))


def _byte_triples(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:]


def count_triples(sample: DataFrame) -> DataFrame:
    """(lang, triple, n): how often each run of three bytes occurs in each language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, n = np.unique(np.concatenate([_byte_triples(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "triple": found.astype(np.int64), "n": n})

    return sample.mapInPandas(run, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def _bits(counts: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each counted symbol in its context, and of an escape from each context.

    A context with N bytes seen and q distinct ones gives the escape q / (N + q).
    """
    total = np.bincount(context, counts, contexts)
    kinds = np.bincount(context, minlength=contexts)
    room = np.maximum(total + kinds, 1)
    return np.log2(room[context] / counts), np.log2(room / np.maximum(kinds, 1)) * (kinds > 0)


class ContextTrees:
    """Frozen code lengths of all languages, indexed by byte values."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.triples = np.unique(counts["triple"].to_numpy(np.int64))
        width = len(self.languages)
        self.escape = np.zeros((1 << 16, width), np.float32)  # from a two-byte context
        self.short = np.zeros((1 << 16, width), np.float32)  # second byte of a pair after the first, escapes included
        self.saved = np.zeros((len(self.triples) + 1, width), np.float32)  # by a triple that was seen
        for k, lang in enumerate(self.languages):
            own = counts[counts["lang"] == lang]
            triple, n = own["triple"].to_numpy(np.int64), own["n"].to_numpy(np.float64)
            single = np.bincount(triple & 0xFF, n, 256)
            seen = np.flatnonzero(single)
            known, leave = _bits(single[seen], np.zeros(len(seen), np.int64), 1)
            alone = np.full(256, leave[0] + 8.0)
            alone[seen] = known
            pairs = np.bincount(triple & 0xFFFF, n, 1 << 16)
            seen = np.flatnonzero(pairs)
            known, leave = _bits(pairs[seen], seen >> 8, 256)
            short = (leave[:, None] + alone[None, :]).ravel()
            short[seen] = known
            known, leave = _bits(n, triple >> 8, 1 << 16)
            self.short[:, k], self.escape[:, k] = short, leave
            self.saved[np.searchsorted(self.triples, triple) + 1, k] = known - leave[triple >> 8] - short[triple & 0xFFFF]
        # place of a triple in ``saved``: by its context if that was seen, then by its last byte
        seen, context = np.unique(self.triples >> 8, return_inverse=True)
        self.context = np.zeros(1 << 16, np.int32)
        self.context[seen] = np.arange(1, len(seen) + 1)
        self.place = np.zeros((len(seen) + 1, 256), np.int32)
        self.place[context + 1, self.triples & 0xFF] = np.arange(1, len(self.triples) + 1)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the text takes under each language, from its third byte on."""
        triple = _byte_triples(text)
        context = triple >> 8
        place = self.place[self.context[context], triple & 0xFF]
        parts = (self.escape[context], self.short[triple & 0xFFFF], self.saved[place])
        return sum(p.sum(axis=0, dtype=np.float64) for p in parts)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Build the trees from a bounded sample. Only distinct byte triples reach the driver."""
    counts = count_triples(training_sample(labelled, id_col, text_col, lang_col, per_language))
    return ContextTrees(counts.toPandas())


def identify_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Add the predicted language of every whole text: ``lang_pred`` and ``score``.

    ``score`` is the language's share of probability if all are equally likely
    beforehand. Texts that are null or have no letter, and all texts if nothing
    was learned, give ``und`` with score 0. Texts under three bytes, which have no
    context, share the score evenly and take the first language. All rows and
    columns are kept; existing columns of these two names are replaced.
    """

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(predictions, then_trimmed(batches))

    def predictions(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for text in texts:
            if text is None or not trees.languages:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            bits = trees.code_lengths(text)
            best = int(bits.argmin())
            langs.append(trees.languages[best])
            scores.append(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    lettered = F.when(F.col(text_col).rlike(HAS_LETTER), F.col(text_col))
    # as if nondeterministic, so that a filter on the result does not judge every text again
    judged = F.pandas_udf(judge, "lang_pred string, score double").asNondeterministic()(lettered)
    found = docs.withColumn("score", judged)
    return found.withColumn("lang_pred", F.col("score.lang_pred")).withColumn("score", F.col("score.score"))

"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; its measurement and one failure bit
are stored. Policies are versioned bit masks over that ledger, so a new policy
or an ablation (what would return if a rule were dropped) needs only bitwise
operations on stored integers and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.words import SPACE, windows, word_bounds, stretch_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals", "n_marks")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_LETTER[0xC3:0xF5] = True  # first bytes of letters beyond ASCII
_BLANK = " \t\n\r\x0b\x0c"


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES; all 0 without words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return (0,) * len(MEASURES)
    hashes = stretch_hashes(data, starts, ends)
    triples = windows(hashes, 3)
    repeated = 0
    if len(triples):
        order = np.argsort(triples)
        same = np.diff(triples[order]) == 0
        covered = np.zeros(n + 2, bool)
        at = order[np.append(same, False) | np.append(False, same)]
        for k in range(3):
            covered[at + k] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return (
        n,
        int(np.count_nonzero(~SPACE[data] & ((data & 0xC0) != 0x80))),
        int(np.count_nonzero(_SYMBOL[data])),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        int(np.count_nonzero(_LETTER[data])),
        int(np.count_nonzero(_CAPITAL[data])),
        int(np.count_nonzero(_MARK[data])),
    )


def rules() -> dict[str, Column]:
    """Failure condition of each rule, by name; a rule's bit is its place in this order.

    Append new rules at the end, so that stored ledgers keep their meaning.
    """
    c = F.col
    return {
        "few_words": c("n_words") < 50,
        "repeated_words": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "symbol_heavy": 10 * c("n_symbols") > c("n_words"),
        "duplicate_lines": 2 * c("n_dup_lines") > c("n_lines"),
        "shouting": 2 * c("n_capitals") > c("n_letters"),
        "exclaiming": 10 * c("n_marks") > c("n_words"),
        "word_length": ~c("word_chars").between(2 * c("n_words"), 15 * c("n_words")),
        "few_letters": 2 * c("n_letters") < c("word_chars"),
    }


POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbol_heavy", "duplicate_lines", "shouting", "exclaiming",
               "word_length", "few_letters"),
}
CURRENT_POLICY = "2024-1"


def rule_bits(names: tuple[str, ...]) -> int:
    """The mask of the named rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in names)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text once and store one failure bit per rule.

    Returns id_col, the MEASURES (long) and fail_bits (long), one row per input
    row. Null, empty and blank texts measure 0 and fail ``few_words`` only.
    Repeated rows are judged each; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measure(t) for t in batch["text"]], columns=MEASURES)
            rows.insert(0, "id", batch["id"].array)
            yield rows

    kind = docs.schema[id_col].dataType.simpleString()
    measured = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
                .mapInPandas(run, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)))
    bits = F.lit(0).cast("long")
    for place, failed in enumerate(rules().values()):
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << place)).otherwise(0).cast("long"))
    return measured.withColumn("fail_bits", bits).withColumnRenamed("id", id_col)


def apply_policy(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` (no rule of the policy failed) and ``sole_rule``: the rule whose
    removal from the policy would keep a rejected document, if there is one."""
    mask = rule_bits(POLICIES[policy])
    failed = F.col("fail_bits").bitwiseAND(F.lit(mask))
    sole = F.coalesce(*[F.when(failed == rule_bits((name,)), F.lit(name)) for name in POLICIES[policy]])
    return ledger.withColumn("kept", failed == 0).withColumn("sole_rule", sole)


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that would return without it.

    The ledger shrinks to one row per distinct bit pattern before rules are told apart.
    """
    names = POLICIES[policy]
    patterns = (ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(rule_bits(names))).alias("bits"))
                .agg(F.count("*").alias("n")))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(rule_bits((n,))).cast("long").alias("bit")) for n in names]))
    rows = patterns.select("bits", "n", each.alias("r")).select("bits", "n", "r.rule", "r.bit")
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")
    return rows.groupBy("rule").agg(count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
                                    count(F.col("bits") == F.col("bit")).alias("returned_without"))

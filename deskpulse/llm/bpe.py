"""Byte-pair encoding and decoding with a published vocabulary file.

The file is a ``tokenizers`` JSON of the word-ending kind: texts are composed
(NFC) and lower-cased, cut into words, digits and symbol runs, and every such
piece is merged by rank from its bytes, the last one marked as a word end.
Special tokens written out in a text become their own ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame

from deskpulse.llm.scratch import then_trimmed

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
REMEMBERED = 300_000  # results a task keeps of each generation; only speed depends on it
VOCABULARY = "word_bpe_49k.json"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in byte order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals.

    ``merges`` maps a pair of symbols to (rank, merged symbol). Live symbols form
    a doubly linked list; queue entries whose symbols have changed are skipped.
    """
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(queue)
    symbols = [*symbols, -1]
    while queue:
        _, merged, i, pair = heapq.heappop(queue)
        j = right[i]
        if (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = merged, -1
        right[i] = right[j]
        if right[i] < n:
            left[right[i]] = i
        for a in (left[i], i):
            if a >= 0 and right[a] < n and (found := merges.get(key := (symbols[a], symbols[right[a]]))):
                heapq.heappush(queue, (*found, a, key))
    return [s for s in symbols if s >= 0]


class Remembered(dict):
    """``make(key)`` of the keys seen last: a full generation ages, and the one before it goes."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        self.older = {}
        self.clear()


def words_of(run: str) -> list[str]:
    """The words, digits and symbol runs in a run of non-space characters."""
    return [run] if run.isalpha() or run[:1] == " " else PIECES.findall(run)


class WordEncoder:
    """Cuts texts into runs and encodes their words; how a word is merged is left to subclasses."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def merged(self, word: str) -> list[int]:
        """Ids of a lower-cased word."""
        raise NotImplementedError

    def encode_word(self, word: str) -> list[int]:
        """Ids of a special token, which follows a space, or of a lower-cased word."""
        return [self.special[word[1:]]] if word[0] == " " else self.merged(word)

    def runs(self, text: str) -> list[str]:
        """The composed, lower-cased text cut at white space; special tokens follow a space."""
        runs: list[str] = []
        for part in self.cut.split(text) if self.cut and "<" in text else [text]:
            if part in self.special:
                runs.append(" " + part)
                continue
            part = unicodedata.normalize("NFC", part)
            # one character at a time where the lower case of a letter depends on its neighbours
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            runs += part.replace("\n", " ").split(" ")
        return runs


class Encoder(WordEncoder):
    """Encodes texts to ids and ids to text, as the vocabulary's own library does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        super().__init__({t["content"]: t["id"] for t in spec["added_tokens"]})
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.inner = [vocab[c] for c in byte_letters()]
        self.final = [vocab[c + "</w>"] for c in byte_letters()]

    def merged(self, word: str) -> list[int]:
        data = word.encode()
        return merge_symbols([*(self.inner[b] for b in data[:-1]), self.final[data[-1]]], self.merges)

    def encode(self, text: str) -> list[int]:
        return [i for run in self.runs(text) for word in words_of(run) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings in order, one space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))


class Renderings(Remembered):
    """``render(ids)`` of each word, and ``join`` of its words for a longer run of non-space characters."""

    def __init__(self, encoder: WordEncoder, render: Callable, join: Callable, most: int = REMEMBERED):
        def spell(run: str):
            words = words_of(run)
            return render(encoder.encode_word(run)) if words == [run] else join([self[word] for word in words])

        super().__init__(spell, most)
        self.runs = encoder.runs

    def of(self, text: str) -> map:
        """The renderings of the text's runs, in order. Words never span white space."""
        return map(self.__getitem__, self.runs(text))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _joined(spellings: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join([ids for ids, _ in spellings]), " ".join([tokens for _, tokens in spellings])


@lru_cache(maxsize=2)
def _spellings(path: str) -> Renderings:
    """Decimal ids and decoded tokens of each run."""
    e = Encoder(path)
    return Renderings(e, lambda ids: (" ".join(map(str, ids)), e.decode(ids)), _joined)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns id_col, n_tokens, ids (decimal ids joined by one space) and decoded.
    A null, empty or blank text has no ids and an empty decoding. Other columns
    are ignored; repeated rows are encoded each; an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spellings = _spellings(path)
        for batch in then_trimmed(batches, spellings.forget):
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids, decoded = [], []
                for text in part["text"]:
                    numbers, tokens = _joined([run for run in spellings.of(text or "") if run[0]])
                    ids.append(numbers)
                    decoded.append(tokens)
                yield pd.DataFrame({
                    "id": part["id"],
                    "n_tokens": [i.count(" ") + 1 if i else 0 for i in ids],
                    "ids": ids,
                    "decoded": decoded,
                })

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    out = rows.mapInPandas(run, f"id {kind}, n_tokens long, ids string, decoded string")
    return out.withColumnRenamed("id", id_col)

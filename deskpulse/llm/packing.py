"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt into randomised groups, and each group is packed on its own
by first-fit decreasing: pieces go, longest first, into the first sequence with
room, which a tournament tree over the free room of all sequences finds in
logarithmic time. A document is cut only where it exceeds a sequence, except for
a fixed share of documents that are cut into halving lengths: packed last, these
small pieces fill the gaps that whole documents leave.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.bpe import Renderings, WordEncoder, byte_letters
from deskpulse.llm.scratch import then_trimmed

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_DOCUMENTS = 4000  # mean number of documents in a group
FILLER_SHARE = 16  # one document in so many is cut into filler pieces
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"


class TournamentTree:
    """Free room of every bin, with the larger of two children in each inner node."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the first bin that can hold it: (bin, room before)."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        before, found = room[node], node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, before


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece; no piece may exceed the capacity. Ties keep their order."""
    tree = TournamentTree(len(lengths), capacity)
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found, room = tree.place(lengths[i])
        placed[i] = found, capacity - room
    return placed


def cut_lengths(tokens: int, capacity: int, filler: bool) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the rest.

    The rest of a filler document is cut into the powers of two that add up to it.
    """
    full, rest = divmod(tokens, capacity)
    tail = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1] if filler else [rest] * (rest > 0)
    return [capacity] * full + tail


class LibraryEncoder(WordEncoder):
    """Words merged by the vocabulary's own library."""

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        super().__init__({token.content: i for i, token in library.get_added_tokens_decoder().items()})
        self.model = library.model
        self.letters = dict(enumerate(byte_letters()))

    def merged(self, word: str) -> list[int]:
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(letters)]


@lru_cache(maxsize=2)
def _id_bytes(path: str) -> Renderings:
    return Renderings(LibraryEncoder(path), lambda ids: array("I", ids).tobytes(), b"".join)


def tokenised_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text, add the end id, and cut it into pieces.

    Returns id_col, start, length, ids_crc32 (of the piece's little-endian 32-bit
    ids) and doc_tokens. A null or empty text is one piece with the end id only.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = _id_bytes(path), array("I", [END_ID]).tobytes()
        for batch in then_trimmed(batches, ids_of.forget):
            rows = []
            for doc, text, filler in zip(batch["id"], batch["text"], batch["filler"]):
                data = memoryview(b"".join(ids_of.of(text or "")) + end)
                start = 0
                for length in cut_lengths(len(data) // 4, capacity, filler):
                    rows.append((doc, start, length, zlib.crc32(data[4 * start : 4 * (start + length)]), len(data) // 4))
                    start += length
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       (F.pmod(F.xxhash64(F.lit("filler"), docs[id_col]), F.lit(FILLER_SHARE)) == 0).alias("filler"))
    return rows.mapInPandas(run, f"id {kind}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    Returns one row per piece: id_col, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Pieces of a sequence follow each other without gaps
    from offset 0, and pieces of a document cover it without overlap. Repeated
    rows are packed each; an empty table gives no rows; other columns are ignored.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    pieces = tokenised_pieces(docs, path, capacity, id_col, text_col)
    # equal ids with unequal text may share a group; hashing the whole row keeps groups even
    pieces = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.lit("group"), id_col, "doc_tokens"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", id_col, "start", "ids_crc32"], ascending=False, kind="stable")
        placed = first_fit_decreasing(group["length"].tolist(), capacity)
        group["sequence_id"] = [(int(g) << 32) + b for g, (b, _) in zip(group["pack_group"], placed)]
        group["offset"] = [offset for _, offset in placed]
        return group.drop(columns="pack_group")

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {PIECE_SCHEMA}, sequence_id long, offset long"
    return pieces.groupBy("pack_group").applyInPandas(pack, schema)

"""Order-independent document fingerprints that can be updated piece by piece.

A text is cut into pieces: its paragraphs, and within them stretches of over 40
characters that end with a sentence, or after 120 characters. Each piece is hashed to a wide vector of bits, and the
fingerprint is the sum of these vectors, kept in 32-bit lanes that are packed two
to a 64-bit word and wrap around. Equal multisets of pieces have equal sums,
adding or deleting a piece adds or subtracts its vector, blank lines count for nothing, and the distance of two
sums estimates how many pieces differ. Built-in Spark expressions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"[^\n]{1,40}[^\n.!?]{0,80}[.!?]*+"  # without the line break, so that a last line is like any other
SEEDS = (1, 2)  # 64 lanes from each
_BIT = 0x0000000100000001  # lowest bit of both lanes of a word


def fingerprint(text: Column) -> Column:
    """Array of longs: the number of pieces, then the packed sums; all 0 for null or empty."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    hashes = F.transform(pieces, lambda p: F.struct(*[F.xxhash64(F.lit(s), p).alias(f"h{s}") for s in SEEDS]))
    zero, lanes = F.lit(0).cast("long"), F.sequence(F.lit(0), F.lit(31))

    def sums(hashes: Column, seed: int) -> Column:
        """Word k adds up bits k and k + 32 of all hashes."""
        bits = lambda h, k: F.call_function("shiftrightunsigned", h[f"h{seed}"], k).bitwiseAND(F.lit(_BIT))
        return F.transform(lanes, lambda k: F.aggregate(hashes, zero, lambda total, h: total + bits(h, k)))

    # wrapping the hashes in an array of one computes them once for all lanes
    return F.transform(F.array(hashes), lambda h: F.concat(F.array(F.size(h).cast("long")), *[sums(h, s) for s in SEEDS]))[0]


def inserted(sums: Column, text: Column) -> Column:
    """The fingerprint after adding whole paragraphs, wherever they go."""
    return F.zip_with(sums, fingerprint(text), lambda a, b: a + b)


def deleted(sums: Column, text: Column) -> Column:
    """The fingerprint after deleting whole paragraphs that it contains."""
    return F.zip_with(sums, fingerprint(text), lambda a, b: a - b)


def spell(sums: Column) -> Column:
    """The fingerprint as lower-case hexadecimal text, 16 digits for each word."""
    return F.array_join(F.transform(sums, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, 0 to 1.

    Each lane counts the pieces whose bit is set; twice that less the number of pieces
    is a sum of random signs. The squared distance of such sums grows with the pieces
    that differ, their squared lengths with the pieces there are.
    """
    lanes = lambda w: (w.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(w, 32))

    def step(total: Column, x: Column) -> Column:
        apart, size = total["apart"], total["size"]
        for p, q in zip(lanes(x["a"]), lanes(x["b"])):
            p, q = (2 * p - a[0]).cast("double"), (2 * q - b[0]).cast("double")
            apart, size = apart + (p - q) * (p - q), size + p * p + q * q
        return F.struct(apart.alias("apart"), size.alias("size"))

    words = F.arrays_zip(F.slice(a, 2, 1 << 30).alias("a"), F.slice(b, 2, 1 << 30).alias("b"))
    share = F.aggregate(words, F.struct(F.lit(0.0).alias("apart"), F.lit(0.0).alias("size")), step,
                        lambda t: F.greatest(F.lit(0.0), 1 - t["apart"] / F.greatest(t["size"], F.lit(1.0))))
    return F.when(a == b, 1.0).otherwise(share)

"""Find secrets in texts: known shapes first, then strings too random to be words.

Every step is a built-in Spark expression. A string of one character class
(hexadecimal digits, base64, or base64 with - and _ as in addresses) is scanned with a sliding window whose
Shannon entropy is updated from the counts of the leaving and the entering
character. Runs of high-entropy windows become spans, unless they stand beside nothing
but parts on the allow list, or read like names: words and numbers of some length, where
random strings change between letters, capitals and digits at every other character.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
#: kind: pattern, group whose length counts, least length
KNOWN_SHAPES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
_LONE = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[0-9+/]*+[A-Za-z])"
_URL_SAFE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9]*+[_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])"
#: pattern of a whole string with a digit and a letter (with - or _, of both cases, as page names rarely have), least entropy of a window in bits a character
CHARACTER_CLASSES = (
    (_LONE + r"[0-9a-fA-F]{20,}+(?![A-Za-z0-9+/])", 3.0),
    (_LONE + r"(?![0-9a-fA-F]++(?![A-Za-z0-9+/]))[A-Za-z0-9+/]{20,}+", 3.7),
    (_URL_SAFE + r"[A-Za-z0-9_-]{20,}+", 3.8),
)
ALLOWED = r"(?i)example|sample|placeholder|dummy|(.)\1{5}|0123456|abcdefg"
#: stretches of a name: a word, capitals or a number
STRETCH = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"
NAME_STRETCH = 2.8  # least mean length of the stretches of a name or path
MASK = "[secret]"
_NO_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, group: int, kind: str, locate) -> Column:
    """Spans in the pattern's matches, leftmost first and non-overlapping, in code points.

    ``locate(part)`` gives the (first, last) of a span within a match, whose
    ``group`` is ``part``, or null. Positions are running sums of the lengths of the
    matches and of the gaps between them, so a text is read once per pattern.
    """
    none = F.array().cast(_NO_SPANS)
    groups = {"match": 0} | ({"part": group} if group else {})
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           *[F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(name) for name, g in groups.items()])

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        spans = F.filter(F.array(locate(x["match"], x["part" if group else "match"])), lambda span: span.isNotNull())
        found = F.transform(spans, lambda span: F.struct(
            (begin + span["first"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + span["last"]).alias("end")))
        return F.struct((begin + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"), F.concat(done["spans"], found).alias("spans"))

    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _long_enough(least: int):
    """The whole match, if its part has the least length."""
    return lambda match, part: F.when(F.length(part) >= least, F.struct(F.lit(0).alias("first"), F.length(match).alias("last")))


def _reads_like_a_name(string: Column) -> Column:
    """Whether the letters and digits of a string come in stretches as long as those of words and numbers."""
    return F.length(F.regexp_replace(string, "[^A-Za-z0-9]", "")) >= NAME_STRETCH * F.regexp_count(string, F.lit(STRETCH))


def _random_run(least_bits: float):
    """From the first to the last window of a string whose entropy reaches the least.

    With c the count of each character in a window of w, the entropy is
    log2(w) - sum(c log2 c) / w. Moving on by one character changes two counts, and the window
    is carried along, so the time grows with the length of the string.
    An allowed part clears only a string that is not random enough beside it: a long
    key may hold six equal characters by chance, and then counts in full. A path counts if it or
    one of its parts doesn't read like a name.
    """
    most = WINDOW * (math.log2(WINDOW) - least_bits) + 1e-9
    weights = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]
    gained = F.lit([after - before for before, after in zip(weights, weights[1:])])  # by one more of c equal characters

    def seen(state: Column) -> dict[str, Column]:
        """First and last position of random windows, the state's own included."""
        high = (state["at"] >= WINDOW) & (state["total"] <= most)
        return {"first": F.coalesce(state["first"], F.when(high, state["at"] - WINDOW)), "last": F.when(high, state["at"]).otherwise(state["last"])}

    def step(state: Column, new: Column) -> Column:
        window = state["window"]
        count = lambda text, c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
        rest = F.substring(window, 2, WINDOW)  # a window that isn't full yet begins with blanks
        gone = F.substring(window, 1, 1)
        left = F.when(gone == " ", 0.0).otherwise(F.get(gained, count(window, gone) - 1))
        return F.struct(F.concat(rest, new).alias("window"), (state["total"] - left + F.get(gained, count(rest, new))).alias("total"),
                        (state["at"] + 1).alias("at"), *[c.alias(name) for name, c in seen(state).items()])

    def run(string: Column) -> Column:
        nothing = F.lit(None).cast("int")
        start = F.struct(F.lit(" " * WINDOW).alias("window"), F.lit(0.0).alias("total"), F.lit(0).alias("at"), nothing.alias("first"), nothing.alias("last"))
        return F.aggregate(F.split(string, "", -1), start, step, lambda state: F.struct(*[c.alias(name) for name, c in seen(state).items()]))

    def locate(match: Column, _: Column) -> Column:
        judged = F.filter(F.concat(F.array(match), F.split(match, "/")), lambda part: F.length(part) >= WINDOW)
        random = F.exists(judged, lambda part: ~_reads_like_a_name(part))
        runs = F.filter(F.transform(F.split(match, ALLOWED), run), lambda found: found["first"].isNotNull())
        whole = F.struct(F.lit(0).alias("first"), F.length(match).alias("last"))
        return F.when(random, F.when(match.rlike(ALLOWED), F.when(F.size(runs) > 0, whole)).otherwise(F.get(runs, F.lit(0))))

    return locate


def _merged(spans: Column) -> Column:
    """Overlapping spans of one kind as one, as when a string and a part of it are both random."""

    def step(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        both = F.struct(last["start"].alias("start"), s["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["start"] < last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(both))).otherwise(
            F.concat(done, F.array(s)))

    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.array_sort(spans), F.array().cast(_NO_SPANS), step))


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: (start, kind, end) of every secret, in that order.

    ``kind`` indexes KINDS, positions are code points and ``end`` is exclusive. Known
    shapes may overlap each other; a random string counts only where no known shape
    is. Null and empty texts have no spans. All rows and columns are kept; an
    existing column named ``spans_col`` is replaced.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    known = F.concat(*[_spans(text, pattern, group, kind, _long_enough(least))
                       for kind, (pattern, group, least) in KNOWN_SHAPES.items()])
    random = F.concat(*[_spans(text, pattern, 0, "entropy", _random_run(bits)) for pattern, bits in CHARACTER_CLASSES])
    found = docs.withColumn(spans_col, F.struct(known.alias("known"), random.alias("random")))
    apart = F.filter(F.col(spans_col)["random"], lambda r: ~F.exists(
        F.col(spans_col)["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn(spans_col, F.array_sort(F.concat(F.col(spans_col)["known"], _merged(apart))))


def spell_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every stretch covered by spans replaced by MASK."""
    rest = lambda at: F.substr(text, at + 1)

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        before = F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, before).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda done: F.concat(done["out"], rest(done["at"]))))

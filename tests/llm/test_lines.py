"""Line removal against comparing every line with all earlier ones."""

import random

from deskpulse.llm import lines

LEAST = lines.LEAST_WORDS, lines.LEAST_CHARACTERS


def near(a, b):
    """Whether one edited word makes the lines equal, with enough left of both for it to count."""
    if a == b:
        return True
    if len(a) == len(b):
        pairs = [(a[:k] + a[k + 1 :], b[:k] + b[k + 1 :]) for k in range(len(a))]
    else:
        short, long = sorted((a, b), key=len)
        pairs = [(short, long[:k] + long[k + 1 :]) for k in range(len(long))]
    shared = [x for x, y in pairs if x == y]
    enough = min(len(a), len(b)) >= LEAST[0] or any(len("".join(x)) >= LEAST[1] for x in shared)
    return bool(shared) and enough


def test_lines_match_a_comparison_with_all_earlier_ones(spark):
    draw = random.Random(12)
    words = ["red", "Red", "blue", "a", "extraordinarily", "unmistakable", "日本語のとても長い文章です", "x1"]
    base = [draw.choices(words, k=draw.randint(1, 9)) for _ in range(40)]

    def line():
        out = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            at = draw.randrange(len(out) + 1)
            out[at : at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(words)]])
        return draw.choice([" ", "  "]).join(out)

    texts = ["\n".join(line() for _ in range(draw.randint(0, 12))) for _ in range(40)] + [None, "", "\n \n"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, lines int")
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"], r["lines"]) for r in lines.remove_repeated_lines(docs).collect()}
    seen, gone = [], 0
    for i, text in enumerate(texts):
        kept = []
        for part in (text or "").split("\n"):
            key = part.encode().lower().decode().split()
            if not key or not any(near(key, other) for other in seen):
                kept.append(part)
            if key:
                seen.append(key)
        removed = len((text or "").split("\n")) - len(kept)
        gone += removed
        assert got[i] == (None if text is None else "\n".join(kept), removed, 5), (i, text)
    assert 50 < gone < len(seen) - 20

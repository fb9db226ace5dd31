"""Drawing, mixing and hard negatives against brute force over small built rows, odd ones included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import hits, importance, mixing, negatives

DOCS = "doc_id long, text string, source string, size long, key string, rank int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 9, "clash", 7) for i, t, s in rows], DOCS)


def runs_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_plain_sums(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "SLICE", 50)
    draw = random.Random(1)
    words = ["Zug", "été", "a1", "ÉTÉ", "bahn", "the", "of", "日本"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) + draw.choice([".", "", "!\n"]) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate([*texts, None, "", " \n", "the-" * 3000])] + [(3, texts[3], "s"), (None, texts[4], None)]
    target = ["the Zug of bahn", None, "été été"]
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s, t = (Counter(bucket(r) for text in side for r in runs_of(text, longest)[1]) for side in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = []
    for i, text, _ in rows:
        n, runs = runs_of(text, longest)
        weight = sum(gain(bucket(r)) for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is None, w[0]))
    for place, row in enumerate(long_enough[: 30 * len(long_enough) // 100], 1):
        row[5] = place
    aim = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance.draw_like_target(docs(spark, rows), aim, percent=30, longest=longest).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(w)) for w in want)


def test_draw_from_empty_tables(spark):
    none = docs(spark, [])
    assert importance.draw_like_target(none, none).count() == 0
    smoothed = math.floor(1000 * math.log(10002 / 20000))
    assert importance.draw_like_target(docs(spark, [(1, "a b", "s")]), none).first()["weight"] == smoothed


def test_planes_add_up_negative_gains():
    draw = np.random.default_rng(2)
    gains = draw.integers(-9000, 9000, importance.BUCKETS)
    counts = draw.integers(0, 3, (3, importance.BUCKETS)) * draw.integers(0, 70000, (3, 1))
    assert importance.GainPlanes(gains).sums(counts).tolist() == (counts @ gains).tolist()


def shared_targets(sizes, percent):
    """Targets by pouring each source's share and handing on what its limit doesn't hold."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    most = {s: 3 * sizes[s] for s in names}
    full = set()
    while True:
        open_ = [s for s in names if s not in full]
        rest = sum(sizes.values()) * percent / 100 - sum(most[s] for s in full)
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        new = {s for s in open_ if target[s] > most[s]}
        if not new:
            return target | {s: float(most[s]) for s in full}
        full |= new


@pytest.mark.parametrize("percent", [40, 100, 290])
def test_mix_meets_every_target(spark, percent):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["big"] * 6 + ["b", "é", "", "tiny", None])) for i in range(400)]
    rows += [(400, "w " * 5000, "b"), (401, None, "empty"), (7, "two words", "big"), (7, "two words", "big"), (None, "x", "big"), (None, None, None)]
    sized = docs(spark, rows).withColumn("size", mixing.word_count(F.col("text")))
    mix = mixing.mix_sources(sized, percent=percent).collect()
    assert Counter((r["doc_id"], r["size"]) for r in mix) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in mix:
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        assert r["passes"] * r["size"] <= r["taken"] <= min(3, r["passes"] + 1) * r["size"]
    targets = shared_targets(sizes, percent)
    for r in mix:
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], targets[r["source"]], abs_tol=1e-6)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    again = mixing.mix_sources(sized.repartition(3), percent=percent).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(docs(spark, [])).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(docs(spark, [(1, "", "s")]).withColumn("size", F.lit(None).cast("long"))).collect()] == [0]


def test_hard_negatives_match_full_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "ROWS", 16)
    draw = random.Random(6)
    rows = [(i, [draw.uniform(-0.2, 1) for _ in range(5)], draw.choice([1, 1, 1, 2, 3])) for i in range(150)]
    rows += [(150 + i, rows[0][1], 1 + i % 2) for i in range(30)]  # one vector under many ids: ties
    rows += [(180, [1.0, 2.0], 1)]
    odd = [(190, None, 1), (200, [0.1, None, 0.2, 0.3, 0.4], 1), (210, [float("nan")] * 5, 2), (220, [float("inf")] * 5, 2),
           (230, [0.5] * 5, None), (None, [0.5] * 5, 1), rows[4], rows[10]]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, label int, score string")
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    parts = {i: [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (5 - len(v)) for i, v, _ in rows}
    label = {i: kind for i, _, kind in rows}
    want = set()
    for a in range(0, 181, 10):
        score = {i: sum(x * y for x, y in zip(parts[a], parts[i])) for i in parts}
        near = sorted(parts, key=lambda i: (-score[i], i))
        for p in [i for i in near if label[i] == label[a] and i != a][:3]:
            hard = [i for i in near if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:4]
            want |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard, 1)}
    assert len(want) > 100 and len(got) == len(want) and set(map(tuple, got)) == want
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("scale", [0.01, 1.0, 3e3, 1e9, 1e30])
@pytest.mark.parametrize("shift", [0, -5, 5])
def test_packed_scores_are_exact(scale, shift):
    draw = np.random.default_rng(3)
    anchors, rows = (negatives.whole_components(list((draw.normal(size=(n, 9)) + shift) * scale)) for n in (4, 21))
    exact = [[sum(int(x) * int(y) for x, y in zip(a, r)) for r in rows] for a in anchors]
    held = [[max(-negatives.LONG, min(negatives.LONG, s)) for s in line] for line in exact]
    assert negatives.packed_scores(anchors, rows).tolist() == held


def test_ids_split_documents(spark, monkeypatch):
    monkeypatch.setattr(hits, "WORDS", 8)
    rows = [(i, "t", "s") for i in [*range(2000), 5, None]]
    ids = spark.createDataFrame([(i,) for i in [*range(0, 60, 2), None]], "other long")
    named, rest = (part.collect() for part in hits.split_by_ids(docs(spark, rows), ids, "doc_id"))
    assert sorted(map(str, named + rest)) == sorted(map(str, docs(spark, rows).collect()))
    assert {r["doc_id"] for r in named} >= set(range(0, 60, 2)) and len(named) < 400
    assert None in {r["doc_id"] for r in rest}

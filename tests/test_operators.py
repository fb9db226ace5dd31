"""Operators without a SQL statement of their result, checked against brute force
over small random rows that the tests build (odd rows included)."""

import datetime
import random
from collections import defaultdict

from pyspark.sql import functions as F

from deskpulse.functions.clock import clock_seconds, try_clock_seconds, try_parse_day
from deskpulse.operators.graph import connected_components


def test_clock_texts(spark):
    rows = [("9:05",), ("09:05:07",), ("23:59:59",), ("0:00",), ("-",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(clock_seconds("t", hyphen_is_missing=True).alias("s")).collect()
    assert [r.s for r in got] == [32700, 32707, 86399, 0, None, None]
    bad = spark.createDataFrame([("9h05",), ("25:00",), ("12:5",), ("",), ("24:00",), ("9:05\n",)], "t string")
    assert [r.s for r in bad.select(try_clock_seconds("t").alias("s")).collect()] == [None] * 6


def test_day_texts(spark):
    df = spark.createDataFrame([("1/2/2025",), ("01/02/2025",), ("31/12/2024",), ("30/2/2025",), (None,)], "t string")
    got = [r.d for r in df.select(try_parse_day("t").alias("d")).collect()]
    assert got == [datetime.date(2025, 2, 1), datetime.date(2025, 2, 1), datetime.date(2024, 12, 31), None, None]


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: (r.component, r.size) for r in connected_components(e, n).collect()}
    assert got == want

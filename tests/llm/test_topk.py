"""Top-k search against brute force, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pricepanel.llm.topk import top_matches


def brute_force(rows, k):
    codes = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in sorted(i for i in codes if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[query], codes[i], strict=True)), i)
                        for i in codes if i != query and len(codes[i]) == len(codes[query]))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("kind, block", [("random", 8192), ("ties", 5), ("large", 8192), ("few", 8192)])
def test_matches_brute_force(spark, kind, block):
    rng = random.Random(kind)
    make = {"random": lambda: [rng.gauss(0, 1) for _ in range(8)],
            "ties": lambda: [float(rng.randrange(2)) for _ in range(4)],
            "large": lambda: [rng.gauss(0, 1e5) for _ in range(3)],
            "few": lambda: [rng.random(), -rng.random()]}[kind]
    rows = [(i, make(), i % 3) for i in range(6 if kind == "few" else 300)]
    if kind == "random":
        rows += [(1000, None, 1), (1001, [1.0, None] * 4, 1), (1010, [float("nan")] * 8, 1),
                 (1020, [float("inf")] * 8, 1), (1030, [0.0] * 8, 1), (1040, [1.0, 2.0], 1), (1041, [3.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(5)
    found = top_matches(frame, F.col("vec_id") % 10 == 0, query_block=block)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_matches(frame, F.lit(True)).count() == 0

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fileledger.llm import hard_negatives as mining
from fileledger.llm import queries

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 35), (70, 64, 129), (0, 64, 80)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(3)
    m, k, n = shape
    a, b = rng.integers(-2 ** 26, 2 ** 26, (m, k)), rng.integers(-2 ** 26, 2 ** 26, (k, n))
    assert (mining.product(a, b) == a @ b).all()


def expected(rows):
    usable = {}
    for vec_id, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, other)), vec_id) for vec_id, (_, other) in usable.items())
        same = [(s, i) for s, i in scores if usable[i][0] == label and i != anchor][:5]
        for positive, positive_id in same:
            rest = [(s, i) for s, i in scores if usable[i][0] != label
                    and 30 * -positive <= 100 * -s <= 90 * -positive][:10]
            for rank, (score, vec_id) in enumerate(rest, 1):
                yield anchor, positive_id, rank, vec_id, -positive, -score


def test_mined_negatives_equal_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_VALUES", 1000)  # Several shards.
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.3, 0.9]) for _ in range(6)], rng.choice([1, 1, 1, 4, 5]))
            for i in range(0, 1200)]
    rows[5:10] = [(5, None, 1), (6, [0.1, None] * 3, 1), (7, [float("nan")] * 6, 1),
                  (8, [float("-inf")] * 6, 4), (9, [0.9] * 6, None)]
    frame = spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.mined_negatives(spark, scratch).collect()
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label)
              for i, v, label in rows]
    assert len(found) > 500 and sorted(map(tuple, found)) == sorted(expected(single))


def test_odd_vectors(spark):
    def mined(rows):
        frame = spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA)
        return [tuple(row) for row in mining.hard_negatives(frame, F.col("vec_id") == 0).collect()]

    assert mined([]) == [] and mined([(None, [1.0], 1)]) == [] and mined([(0, [1.0], 1)]) == []
    # A repeated row counts once, and a short vector has zeros behind.
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2), (3, [], 2)]
    assert mined(rows) == [(0, 1, 1, 2, 65536, 32768)]

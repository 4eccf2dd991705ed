"""The bucketed sweep, as-of and previous-time operators against brute force,
with one hot key holding most rows and times on bucket boundaries."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from fileledger.functions.payload import payload_lines
from fileledger.operators.sweeps import count_since, interval_events, open_counts, previous_time

times = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "cold", None]),
                           st.integers(min_value=0, max_value=60)), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(times, st.integers(min_value=1, max_value=15))
def test_open_counts_equal_brute_force(spark, rows, width):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)],
                               "id long, k string, t long")
    events = interval_events(df, "k", F.col("t"), F.col("t") + F.lit(width)) \
        .withColumn("id", F.lit(None).cast("long"))
    queries = df.select("k", "t", F.lit(0).alias("delta"), F.lit(True).alias("is_query"), "id")
    got = {r.id: r.open_count for r in open_counts(events.unionByName(queries), "k", "t", "delta",
                                                   "is_query", bucket_width=7)
           .where("is_query").collect()}
    for i, (k, t) in enumerate(rows):
        expected = sum(1 for k2, t2 in rows if k2 == k and t2 <= t < t2 + width)
        assert got[i] == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "a", "b"]), st.integers(0, 80)), min_size=1,
                max_size=30))
def test_previous_time_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.t): r.prev_time for r in previous_time(df, "k", "t", bucket_width=9).collect()}
    for k, t in rows:
        earlier = [t2 for k2, t2 in rows if k2 == k and t2 < t]
        assert got[(k, t)] == (max(earlier) if earlier else None)


def test_hot_key_spreads_over_buckets(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randrange(0, 10_000)) for _ in range(3000)] + [("cold", 5)]
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)],
                               "id long, k string, t long")
    events = interval_events(df, "k", F.col("t"), F.col("t") + F.lit(100)).withColumn(
        "id", F.lit(None).cast("long"))
    queries = df.select("k", "t", F.lit(0).alias("delta"), F.lit(True).alias("is_query"), "id")
    out = open_counts(events.unionByName(queries), "k", "t", "delta", "is_query", bucket_width=500)
    hot_times = sorted(t for k, t in rows if k == "hot")
    import bisect
    sample = out.where("is_query and k = 'hot'").limit(200).collect()
    for r in sample:
        expected = bisect.bisect_right(hot_times, r.t) - bisect.bisect_right(hot_times, r.t - 100)
        assert r.open_count == expected


def test_events_since_the_last_reset_are_counted_across_buckets(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.randint(0, 60), i, rng.random() < 0.1) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, t long, n long, reset boolean")
    got = {r.n: r.n_since for r in count_since(df, "key", ["t", "n"], "reset", F.floor(F.col("t") / 7)).collect()}
    want, open_events = {}, Counter()
    for key, _, n, reset in sorted(rows, key=lambda row: row[1:3]):
        want[n] = open_events[key]
        open_events[key] = 0 if reset else open_events[key] + 1
    assert got == want


def test_one_carriage_return_ends_a_payload_line(spark):
    df = spark.createDataFrame([("a\r\nb\r\r\n\r\n\r\r\nc\n",)], "text string")
    assert df.select(payload_lines(F.col("text"))).first()[0] == ["a", "b\r", "\r", "c"]

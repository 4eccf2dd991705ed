import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fileledger.llm.components import star_components
from fileledger.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from fileledger.llm.near_duplicates import (
    _bucket_rows, _remaining_links, _signatures, drop_near_duplicates, near_duplicate_groups,
)
from tests.llm.builders import odd_table, table, words


def groups_of(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for one, other in links:
        low, high = sorted((root(one), root(other)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_components_of_a_long_path_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1, 300)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    frame = spark.createDataFrame([*links, (5, 5), (None, 7), (7, 6)], "one long, other long")
    found = {r["vertex"]: r["component"] for r in star_components(frame).collect()}
    assert found == {x: c for x, c in groups_of([p for p in links if p[0] != p[1]]).items()}
    assert star_components(frame.limit(0)).count() == 0


def near_texts(rng):
    """Bases with edits of growing size, a family around one text, shared passages."""
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(6, 120))
        for edits in range(8):
            changed = list(base)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "edit" + str(rng.random())[2:6]
            texts.append(" ".join(changed))
    passage = words(rng, 60)
    texts += [" ".join(words(rng, 50) + passage) for _ in range(30)]
    core = words(rng, 90)
    for _ in range(60):
        changed = list(core)
        changed[rng.randrange(90)] = "x" + str(rng.random())[2:6]
        changed[rng.randrange(90)] = "y" + str(rng.random())[2:6]
        texts.append(" \n".join(changed).upper())
    return texts


def shingles(text):
    found = text.lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = near_texts(random.Random(5))
    sets = [shingles(t) for t in texts]
    links = [(i + 1, j + 1) for i in range(len(sets)) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = groups_of(links)
    rows = near_duplicate_groups(table(spark, texts).repartition(3)).collect()
    assert {r["id"]: r["component"] for r in rows} == {
        i + 1: expected.get(i + 1, i + 1) for i in range(len(texts))}
    assert all(r["n_shingles"] == len(sets[r["id"] - 1]) and r["kept"] == (r["id"] == r["component"])
               for r in rows)


def test_pairs_in_crowded_buckets_are_compared_once_and_all(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(1500):
        base = words(rng, 64)
        texts += [" ".join(base), " ".join(base[:57] + words(rng, 7))]
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text")
    sets = _signatures(docs, 5).localCheckpoint()
    keys = {r["id"]: set(r["keys"]) for r in sets.collect()}
    expected = {(i + 1, i) for i in range(1, 3000, 2) if keys[i] & keys[i + 1]}
    buckets = sets.select("id", F.posexplode("keys").alias("band", "key"), F.lit(3).alias("members"))
    alone = spark.createDataFrame([], "vertex long, component long")
    rest = _bucket_rows(buckets, sets, alone, "keys").join(docs, "id")
    assert {tuple(r) for r in _remaining_links(rest, 5, 0.75).collect()} == expected


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicate_groups(odd_table(spark)).collect()
    assert len(rows) == 11
    found = {r["id"]: (r["n_shingles"], r["component"], r["kept"]) for r in rows}
    assert found[1] == (0, 1, True) and found[2] == (0, 2, True)  # empty texts stay apart
    assert found[6] == (1, 5, False) and found[8] == (1, 8, True) and found[9] == (1, 9, True)
    assert found[None] == (0, None, True)
    assert near_duplicate_groups(odd_table(spark).limit(0)).count() == 0
    kept = drop_near_duplicates(odd_table(spark))
    assert kept.columns == odd_table(spark).columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8, 8, 9]


@pytest.mark.parametrize("weak", [F.md5, lambda text: F.length(text).cast("string")])
def test_exact_groups_compare_bytes_within_a_hash(spark, weak):
    texts = ["ab", "cd", "ab", None, "", "ab", "x" * 70_000, "é", "é", "x" * 70_000]
    for keep, chosen in (("smallest", min), ("largest", max)):
        members = defaultdict(list)
        for i, text in enumerate(texts):
            members[text or ""].append(i + 1)
        rows = exact_duplicate_groups(table(spark, texts), keep=keep, content_hash=weak).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r["id"] - 1] or ""
            assert (r["keep_id"], r["group_size"]) == (chosen(members[text]), len(members[text]))
            assert r["kept"] == (r["id"] == r["keep_id"])
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_exact_copies_keeps_whole_rows(spark):
    docs = odd_table(spark)
    smallest = drop_exact_duplicates(docs)
    assert smallest.columns == docs.columns
    assert sorted(r["doc_id"] for r in smallest.collect()) == [1, 4, 5, 7, 8, 9]
    assert sorted(r["doc_id"] for r in drop_exact_duplicates(docs, keep="largest").collect()) == [
        3, 4, 6, 7, 8, 9]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fileledger.llm import queries
from fileledger.llm.manifest import dataset_manifest, folded
from tests.llm.builders import odd_table, table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root over ``leaves`` and each leaf's (before, after) digests, bottom up."""
    paths, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, at in enumerate(above):
            run, slot = level[at // 8 * 8:at // 8 * 8 + 8], at % 8
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        above = [at // 8 for at in above]
    return level[0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    built = {lang: tree([leaf_of([row[f] for f in fields]) for row in trees[lang]]) for lang in langs}
    root, tops = tree([built[lang][0] for lang in langs])
    for lang, top in zip(langs, tops):
        for row, path in zip(trees[lang], built[lang][1]):
            values, path = [row[f] for f in fields], path + top
            leaf = now = leaf_of(values)
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
                now = leaf_of([*values[:-1], "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])])
            for before, after in path:
                now = sha(before + now + after)
            proof = sha("".join(before + after for before, after in path))
            yield row["doc_id"], leaf, built[lang][0], root, proof, now, now == root


SIX = ["en", None, "de", "", "É", "z"]


@pytest.mark.parametrize("langs, count", [
    (["en"], 1), (["en"], 9), (SIX, 6), (SIX, 130), ([str(i) for i in range(9)], 130)])
def test_manifest_equals_a_plain_tree(spark, scratch, langs, count):
    rows = [(7 * i % 131, langs[i * i % len(langs)], f"src{i % 3}" if i % 5 else None, i if i % 4 else None,
             [None, "", "Some Text É", "small"][i % 4]) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(row) for row in queries.manifest_check(spark, scratch).collect()}
    assert found == set(expected([row.asDict() for row in docs.collect()]))


def test_odd_rows_have_a_place_each(spark):
    docs = odd_table(spark)
    found = dataset_manifest(docs, docs.columns).withColumn("top", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == docs.count()
    assert {row.top for row in found} == {row.root for row in found} and len({row.root for row in found}) == 1
    assert dataset_manifest(table(spark, []), ["doc_id", "text"]).count() == 0

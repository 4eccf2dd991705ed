import hashlib
import random
from collections import Counter

import pytest

from fileledger.llm import queries, repeated_phrases
from fileledger.llm.repeated_phrases import without_repeated_phrases
from tests.llm.builders import odd_table, table, words


def expected(texts, length):
    split = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(text[i:i + length]) for text in split for i in range(len(text) - length + 1))
    for text in split:
        gone = set()
        for i in range(len(text) - length + 1):
            if windows[tuple(text[i:i + length])] > 1:
                gone.update(range(i, i + length))
        kept = [word for i, word in enumerate(text) if i not in gone]
        yield len(text), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()


def texts_with_repeats(rng):
    """Texts with shared passages of all lengths, loops, copies and letters that differ in case only."""
    passages = [words(rng, rng.randint(20, 90)) for _ in range(12)]
    texts = []
    for i in range(150):
        parts = [words(rng, rng.randint(0, 30)) for _ in range(3)]
        passage = rng.choice(passages)
        first = rng.randint(0, 10)
        parts.insert(1, passage[first:first + rng.randint(20, 90)])
        if i % 10 == 0:
            parts.append(["ab", "cd"] * rng.randint(1, 40))
        texts.append(rng.choice([" ", "\n", " \t "]).join(word for part in parts for word in part))
    return texts + [texts[3], texts[3].upper(), texts[4] + " end", None, "", " é é " * 50]


@pytest.mark.parametrize("crowded", [3, None])
@pytest.mark.parametrize("length", [10, 35])
def test_repeated_phrases_equal_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeated_phrases, "BUSY", 3)  # Some keys are broadcast, others are not.
    texts = texts_with_repeats(random.Random(length))
    found = without_repeated_phrases(table(spark, texts).repartition(7), length, crowded=crowded).orderBy("id")
    assert [tuple(row[1:]) for row in found.collect()] == list(expected(texts, length))


def test_registered_query(spark, scratch):
    texts = texts_with_repeats(random.Random(5))
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = queries.repeated_phrases(spark, scratch).orderBy("doc_id")
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert [tuple(row[1:]) for row in found.collect()] == list(expected(texts, 35))


def test_odd_rows(spark):
    docs = odd_table(spark)
    found = without_repeated_phrases(docs).collect()
    assert len(found) == docs.count()
    # A text that repeats one word goes as a whole, other texts have no window.
    assert {row.n_words for row in found if row.n_removed} == {40_000}
    assert sum(row.id is None for row in found) == 1
    assert without_repeated_phrases(table(spark, [])).count() == 0

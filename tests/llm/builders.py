"""Small document tables made up for the tests."""

import random

#: Rows that no operator may stumble over: nulls in every column, empty and
#: blank texts, repeated rows, repeated texts and a very long text.
ODD_TEXTS = [None, None, "", " \n\t ", "a", "a", "Ünïcödé 日本語 🙂", "one two three four", "word " * 40_000]


def table(spark, texts, first_id=1, **more):
    """Documents with the given texts, and columns named as operators name theirs."""
    rows = [(first_id + i, text, "en", f"src{i % 3}", None if text is None else len(text), "x", -1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, id string, score int")


def odd_table(spark):
    """The odd texts, one row twice, and a row of nulls."""
    docs = table(spark, ODD_TEXTS)
    nulls = spark.createDataFrame([(None,) * 7], docs.schema)
    return docs.union(docs.where("doc_id = 8")).union(nulls)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(count)]

import unicodedata
from collections import Counter
from itertools import groupby

from fileledger.plans import search
from tests.builders import O1, O2, P1, P9, U1, base_ledger, inbound_row, outbound_row

TEXTS = ["HDR|Café 12|x", "café CAFÉ 12_12", "", "ΟΔΟΣ'Α İz ٣٤ 𝔸b ½ Ⅷ", "a-b-a\r\nhdr", "١٢x"]


def words(text):
    kind = groupby(text, lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd")
    return ["".join(run).lower() for is_word, run in kind if is_word]


def expected(inbound, outbound):
    counts = [Counter(), Counter(), Counter()]
    for side, texts in enumerate((inbound, outbound)):
        for text in texts:
            counts[side].update(set(words(text)))
            counts[2].update(words(text))
    return {word: tuple(c[word] for c in counts) for word in counts[2]}


def rows(frame):
    return {r.word: (r.n_inbound, r.n_outbound, r.n_occurrences) for r in frame.collect()}


def test_counts_equal_plain_counting_and_grow_by_portions(spark, scratch):
    inbound = [inbound_row(f"I{i}", O1, P1, plaintext=t) for i, t in enumerate(TEXTS)]
    outbound = [outbound_row(f"I{i}", O1, P1, plaintext=t) for i, t in enumerate(TEXTS[:3])]
    early = base_ledger(spark, inbound_files=inbound[:2] + inbound[:1], outbound_files=outbound[:1])
    whole = base_ledger(spark, inbound_files=inbound + inbound[3:5] * 2, outbound_files=outbound)
    assert rows(search.payload_search_index.on(early, f"{scratch}/grown")) == expected(TEXTS[:2], TEXTS[:1])
    for _ in range(2):  # the second time there is nothing to add
        assert rows(search.payload_search_index.on(whole, f"{scratch}/grown")) == expected(TEXTS, TEXTS[:3])
    assert rows(search.payload_search_index.on(whole, f"{scratch}/once")) == expected(TEXTS, TEXTS[:3])


def test_searches_show_listed_files_only(spark, scratch):
    files = [inbound_row("I1", O1, P1, plaintext="Point 7 North"), inbound_row("I2", O2, P1, plaintext="point 7"),
             inbound_row("I3", O1, P9, plaintext="point 7"), inbound_row("I4", O1, P1, plaintext="point 8")]
    led = base_ledger(spark, inbound_files=files, outbound_files=[outbound_row("O1", O1, P1, plaintext="7|POINT")])
    search.index_files(led, scratch)

    def found(text, user):
        return {r.file_key for r in search.search_files.on(led, scratch, text, user).collect()}

    assert {r.file_key for r in search.files_with_words(spark, scratch, "7 point 7").collect()} == {"I1", "I2", "I3", "O1"}
    assert found("POINT 7", U1) == {"I1", "O1"}
    assert found("point", U1) == {"I1", "I4", "O1"}
    assert found("7 absent", U1) == found("--", U1) == found("point", "no key") == set()


def test_words_are_shuffled_once(spark):
    texts = spark.createDataFrame([("inbound", "I1", "b a b"), ("inbound", "I1", "b a b"), ("inbound", "I2", None)],
                                  "direction string, file_key string, Plaintext string")
    found = search.file_words(texts)
    assert sorted(map(tuple, found.collect())) == [("inbound", "I1", "a", 1), ("inbound", "I1", "b", 2)]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fileledger.llm import packing
from fileledger.llm.merkle import beside_next, differing_leaves, edited, fingerprint, fingerprints, likeness
from fileledger.llm.packing import best_fit, packed_documents, packed_pieces
from fileledger.llm.source_mix import capped_targets, least_cost_flow, mixed_documents
from fileledger.llm.token_store import TokenCodes, encode_ids, stored_documents, token_at, write_tokens
from fileledger.llm.tokens import WordEncoder
from tests.llm.builders import odd_table, table, words


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_in_the_whole_text(name):
    rng = random.Random(7)
    texts = ["".join(rng.choice(" .,'\n\tabAé1-_sΣ́ 　") for _ in range(rng.randint(0, 14)))
             for _ in range(5000)]
    texts += ["<|endoftext|> x", "a <|endoftext|> b", "a<|startoftext|>b c", "it's A.B. c,, d", "日本語. テスト",
              "a\n\n\nb c\n\nd\n", "\na b"]
    plain = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    assert WordEncoder(tokenizer(name))(pa.array(texts)) == [np.array(e.ids, "<u4").tobytes() for e in plain]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_punctuation_follows(name):
    encode, asked = WordEncoder(tokenizer(name)), []
    whole = encode.encode_whole
    encode.encode_whole = lambda texts: asked.extend(texts) or whole(texts)
    text = "so river. river, river; river! ~ a~b river~ stone's\nriver? (river)"
    assert encode(pa.array([text])) == whole([text])
    assert sum(part.count(" river") for part in asked) == 1
    assert len(asked) < len(encode.known)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_token_codes_give_every_id_directly(count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, rng.choice([200, 50_000, 2 ** 32 - 1]), count).astype(np.uint32)
    ids[::3] %= 300
    codes = TokenCodes(encode_ids(ids))
    assert len(codes) == count and codes.all().tolist() == ids.tolist()
    assert [codes[i] for i in range(count)] == ids.tolist()
    with pytest.raises(IndexError):
        codes[count]


def test_token_files_round_trip(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(0, 80))) for _ in range(60)] + [None, ""]
    path = f"{scratch}/tokens"
    write_tokens(table(spark, texts).orderBy(F.rand(1)), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    ids = [data + b"\2\0\0\0" for data in WordEncoder(tokenizer("byte_bpe_50k.json")).encode_whole(
        [t or "" for t in texts])]
    rows = stored_documents(spark, path).orderBy("id").collect()
    start = 0
    for i, row in enumerate(rows):
        assert tuple(row) == (i + 1, start, len(ids[i]) // 4, zlib.crc32(ids[i]))
        start += len(ids[i]) // 4
    every = np.frombuffer(b"".join(ids), "<u4")
    assert [token_at(spark, path, i) for i in (0, 777, start - 1)] == every[[0, 777, -1]].tolist()


def test_token_files_of_odd_rows(spark, scratch):
    write_tokens(odd_table(spark), f"{scratch}/odd", tokenizer("byte_bpe_50k.json"), end_id=2)
    rows = stored_documents(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r["id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    write_tokens(odd_table(spark).limit(0), f"{scratch}/none", tokenizer("byte_bpe_50k.json"), end_id=2)
    assert stored_documents(spark, f"{scratch}/none").count() == 0


def placed(rows, length):
    """Checks that sequences have no gap, overlap or excess; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_best_fit_takes_the_fullest_bin_that_holds_an_item():
    assert best_fit(np.array([6, 7, 3, 4, 2]), 10).tolist() == [1, 0, 0, 1, 2]


@pytest.mark.parametrize("task_bins", [packing.TASK_BINS, 500])
def test_pieces_are_packed_tightly(spark, monkeypatch, task_bins):
    monkeypatch.setattr(packing, "TASK_BINS", task_bins)
    rng = random.Random(8)
    sizes = [rng.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").repartition(7).cache()
    rows = packed_pieces(pieces, 100).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(sizes))
    in_one_task = best_fit(np.array(sizes), 100).max() + 1
    assert placed(rows, 100) <= (1 if task_bins > 3000 else 1.02) * in_one_task


def test_packing_cuts_long_documents_and_takes_odd_rows(spark):
    rows = packed_documents(odd_table(spark), tokenizer("word_bpe_49k.json"), length=4096).collect()
    placed(rows, 4096)
    long_one = sorted((r for r in rows if r["id"] == 9), key=lambda r: r["piece"])
    assert [r["length"] for r in long_one] == [4096] * 9 + [40_001 - 9 * 4096]
    assert [r["start"] for r in long_one] == [4096 * i for i in range(10)]
    assert sum(r["id"] == 8 for r in rows) == 2 and sum(r["id"] is None for r in rows) == 1
    assert packed_documents(odd_table(spark).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_targets_stop_at_the_most_repeats():
    assert capped_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 120) == {"a": 20.0, "b": 100.0}
    assert capped_targets({"a": 0, None: 5}, {"a": 1, None: 1}, 7.5) == {"a": 0.0, None: 7.5}


def test_flow_takes_shared_documents_only_where_they_are_needed():
    # "a" could draw on the shared pattern, but then "b" would have to repeat.
    supplies = {("a",): 50, ("a", "b"): 50, ("b",): 10}
    flow = least_cost_flow(supplies, {"a": 50, "b": 60})
    given = {pattern: sum(words_.values()) for pattern, words_ in flow.items()}
    assert given == {("a",): 50, ("a", "b"): 50, ("b",): 10}
    assert sum(f.get("a", 0) for f in flow.values()) == 50
    assert sum(f.get("b", 0) for f in flow.values()) == 60


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", "z", None]), rng.randint(0, 30)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")

    def mix(frame):
        return {r["doc_id"]: r for r in mixed_documents(frame, F.array("source"), F.col("size"), (3, 1, 2))
                .select("doc.doc_id", "doc.source", "size", "source_size", "target", "times").collect()}

    found = mix(docs)
    assert found == mix(docs.repartition(5))
    for source in ("x", "y", "z", None):
        own = [r for r in found.values() if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r["times"] for r in own) - own[0]["target"]) <= 30
    assert max(r["times"] for r in found.values()) <= 2
    odd = mixed_documents(odd_table(spark), F.array("source"), F.length("text"), (3, 1, 2))
    assert odd.count() == 11
    assert mixed_documents(docs.limit(0), F.array("source"), F.col("size"), (1,)).count() == 0


def test_fingerprints_locate_an_edit():
    paragraphs = [f"Sentence one of {i}. Sentence two of {i}." for i in range(30)]
    text = "\n\n".join("\n".join(paragraphs[i:i + 5]) for i in range(0, 30, 5))
    changed = text.replace("two of 7.", "2 of 7.")
    gone, new = differing_leaves(fingerprint(text), fingerprint(changed))
    assert len(gone) == len(new) == 1
    assert 0.98 < likeness(fingerprint(text), fingerprint(changed)) < 1
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint("Other words. Here."), fingerprint(text)) == 0


def test_each_document_meets_the_next_one(spark):
    rng = random.Random(1)
    texts = {i: " ".join(words(rng, 20)) for i in rng.sample(range(5000), 700)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    rows = {r["id"]: r for r in fingerprints(beside_next(docs)).collect()}
    order = sorted(texts, reverse=True)
    assert set(rows) == set(order)
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        changed = edited(texts[doc_id], texts[following])
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[doc_id]["edited_fingerprint"] == fingerprint(changed)
    odd = fingerprints(beside_next(odd_table(spark))).collect()
    assert len(odd) == 11 and {r["n_chars"] for r in odd if r["id"] == 9} == {200_000}
    assert fingerprints(beside_next(odd_table(spark).limit(0))).count() == 0


def test_next_documents_with_ids_that_doubles_cannot_hold(spark):
    rng = random.Random(17)
    texts = {2 ** 60 + rng.randrange(2 ** 40): f"text {i}" for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    order = sorted(texts, reverse=True)
    assert sorted(map(tuple, beside_next(docs).collect()), reverse=True) == [
        (one, texts[one], texts[other]) for one, other in zip(order, [*order[1:], order[0]])]


def test_pipeline_runs_all_stages(spark, scratch):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 60)) for _ in range(80)]
    texts += [texts[0], texts[1] + " more", None]
    docs = table(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(1, 81), 83]
    assert corpus_pipeline.STAGES[3][1](spark, kept, scratch).columns == docs.columns
    placed(corpus_pipeline.run(spark, scratch).collect(), 4096)

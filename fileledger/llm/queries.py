"""The corpus jobs over a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fileledger.llm.common import new_folder
from fileledger.llm.exact_duplicates import exact_duplicate_groups
from fileledger.llm.hard_negatives import hard_negatives
from fileledger.llm.licences import licence_notices
from fileledger.llm.manifest import dataset_manifest, digest, folded, siblings
from fileledger.llm.merkle import beside_next, fingerprints
from fileledger.llm.near_duplicates import near_duplicate_groups
from fileledger.llm.packing import packed_documents
from fileledger.llm.repeated_passages import without_repeats
from fileledger.llm.repeated_phrases import without_repeated_phrases
from fileledger.llm.secret_scan import secrets
from fileledger.llm.source_mix import mixed_documents
from fileledger.llm.token_store import stored_documents, write_tokens
from fileledger.llm.toxicity import fit_toxicity, toxicity_scores


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(column: str = "text"):
    """Runs of characters other than ASCII white space (null: none)."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicate_groups(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts, of which the newest document stays."""
    return exact_duplicate_groups(documents(spark, folder), keep="largest").withColumnRenamed(
        "id", "doc_id")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json")) \
        .withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    docs = documents(spark, folder).select("doc_id", "source", word_count().alias("words"))
    mix = mixed_documents(docs, F.array("source"), F.col("words"), weights=(3, 1, 2))
    return mix.select("doc.doc_id", "size", "source_size", "target",
                      (F.col("times") * F.col("size")).alias("taken"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without a held-out fifth of
    the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    docs = documents(spark, folder).select("doc_id", "text")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels)).select("doc.doc_id", "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back from those files."""
    path = new_folder(spark, "tokens")
    write_tokens(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return stored_documents(spark, path).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms of them."""
    return fingerprints(beside_next(documents(spark, folder))).withColumnRenamed("id", "doc_id")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has secrets, known forms and random strings."""

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("known", "random"))).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes seen before."""
    return without_repeats(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return licence_notices(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector moves on to
    the next of the ten labels first."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each document still belongs to
    it after a third of them had their capital letters changed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = digest(*map(F.col, columns[:-1]), F.translate("text", capitals, capitals.lower()))
    found = dataset_manifest(documents(spark, folder), columns,
                             changed=F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed))
    return found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path"))).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without windows of 35 words that occur elsewhere."""
    return without_repeated_phrases(documents(spark, folder)).withColumnRenamed("id", "doc_id")

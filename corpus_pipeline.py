"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), with all documents that the stage
before it kept, and returns a DataFrame that is written as Parquet and read
again for the next one. ``folder`` holds the tables ``documents`` and
``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fileledger.llm.common import stored
from fileledger.llm.exact_duplicates import drop_exact_duplicates
from fileledger.llm.near_duplicates import drop_near_duplicates
from fileledger.llm.packing import packed_documents
from fileledger.llm.queries import tokenizer_file, word_count
from fileledger.llm.source_mix import mixed_documents
from fileledger.llm.toxicity import fit_toxicity, toxicity_scores


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity_scores(docs, fit_toxicity(docs, labels)).where("score < 0.5").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws each source's share; a document taken twice is there twice."""
    mix = mixed_documents(docs, F.array("source"), word_count(), weights=(3, 1, 2))
    return mix.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

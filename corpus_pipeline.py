"""Turn raw documents into packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and the folder of
stored tables (``documents``, ``labels``, ``benchmark``).  All stages but the last return rows of
the documents table unchanged, less those that they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.decontamination import find_leaks
from meteomart.llm.langid import UNKNOWN, identify_languages, train_language_model
from meteomart.llm.packing import pack_documents
from meteomart.llm.simhash import one_per_group
from meteomart.llm.tokens import read_vocabulary
from meteomart.llm.toxicity import score_toxicity, train_toxicity
from meteomart.session import run_folder

LEAST_LANGUAGE_SCORE = 0.4


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; goes by text alone once trained."""
    found = identify_languages(docs.select("*", F.struct("*").alias("__row")), train_language_model(docs))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("__row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(labels.join(docs.select("doc_id", "text"), "doc_id"))
    found = score_toxicity(docs.select("*", F.struct("*").alias("__row")), model)
    return found.filter(F.col("predicted") == 0).select("__row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return one_per_group(docs, shingle_words=3, distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Rows that share an id go together."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col("__leak"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024 tokens."""
    # Workers still hold memory from the stages before, so they remember fewer words.
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), max_words=200_000)


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

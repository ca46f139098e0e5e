"""Ready-to-run corpus jobs over a folder of stored tables.

Each function takes a session and the folder holding ``<name>.parquet`` and returns
the job's result.  Intermediate tables go to a fresh run folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.decontamination import find_leaks
from meteomart.llm.embeddings import embedding_groups
from meteomart.llm.langid import identify_languages, in_fold, train_language_model
from meteomart.llm.lm_score import cross_entropy_difference
from meteomart.llm.packing import pack_documents
from meteomart.llm.quality import score_quality, train_quality
from meteomart.llm.sharding import assign_shards
from meteomart.llm.simhash import simhash_groups
from meteomart.llm.token_files import token_file_digests
from meteomart.llm.tokens import read_vocabulary
from meteomart.llm.toxicity import score_toxicity, train_toxicity
from meteomart.llm.warc import archive_round_trip
from meteomart.llm.whitening import fit_whitening, whiten, whole_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 3-word shingles, 2 bits apart at most."""
    found = simhash_groups(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 equal shards by document id, with the shard each would have
    among 17."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * 16, [1.0] * 17).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents stored as Huffman-coded token ids and read back."""
    return token_file_digests(_table(spark, data_dir, "documents"), read_vocabulary("word_bpe_49k.json"))


def warc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back record by record."""
    return archive_round_trip(_table(spark, data_dir, "pages"))


def _language_network(spark: SparkSession, data_dir: str):
    docs = _table(spark, data_dir, "documents")
    return train_language_model(docs.filter(~in_fold(F.col("doc_id"), 4, 2)))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(F.col("doc_id"), 4, 2).alias("held_out"))
    return identify_languages(docs, _language_network(spark, data_dir)).drop("text")


def _toxicity_model(spark: SparkSession, data_dir: str):
    labels = _table(spark, data_dir, "labels").filter(~in_fold(F.col("doc_id"), 3, 1))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity(labels.select("doc_id", "toxic").join(docs, "doc_id"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(F.col("doc_id"), 3, 1).alias("held_out"))
    return score_toxicity(docs, _toxicity_model(spark, data_dir)).drop("text")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents with at most a fifth of their words edited."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_groups(_table(spark, data_dir, "embeddings"))


def lm_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good, against all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = cross_entropy_difference(docs, good.filter("good")).drop("text")
    return scored.join(good, "doc_id", "left").select(
        "doc_id", "good", "score", "target_entropy", "background_entropy")


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main components of every embedding, with mean 0 and variance 1 over all different ones."""
    points = whole_vectors(_table(spark, data_dir, "embeddings")).select("vec_id", "point")
    fit = fit_whitening(points, components=4)
    shares = [float(v) / fit.total_variance for v in fit.variances] if fit else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return (whiten(points, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows if fit else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error if fit else 0.0).alias("identity_error")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    rows = docs.select("doc_id", "text", in_fold(F.col("doc_id"), 5, 0).alias("held_out"))
    return score_quality(rows, train_quality(labels, docs)).drop("text")

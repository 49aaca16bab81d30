"""From raw documents to packed training sequences: five stages, each stored before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, mixing, near_duplicates, packing, secret_scan
from starloom.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the learned languages."""
    known = language.learn_dictionaries(docs)
    found = language.identify_language(F.col("text"), known)
    return docs.withColumn("_found", found).where("not _found.rejected").drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=5)
    dropped = groups.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = docs.withColumn("text", secret_scan.without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    taken = (mixing.copies_to_take(docs, mixing.word_count(F.col("text")))
             .groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return docs.join(taken, "doc_id").withColumn("_copy", copies).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of 4096 tokens; each piece comes with its token ids."""
    return packing.pack_stored(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet in the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

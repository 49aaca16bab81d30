"""Ready jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (byte_pairs, exact_search, fill_middle, language, licence_scan, mixing, near_duplicates,
                          near_search, packing, repeated_passages, secret_scan, source_divergence, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Stable fold of a row by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of general kinds, a digest of their places, and all spans."""
    general = [r.kind for r in secret_scan.GENERAL_RULES]
    base = F.filter("found", lambda x: F.substring_index(x, ":", 1).isin(general))
    kinds = F.transform("found", lambda x: F.substring_index(x, ":", 1))
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in general]
    return (_table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
            .select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                    F.array_join("found", ",").alias("spans")))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four folds; ``held_out`` marks the fifth."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    known = language.learn_dictionaries(docs.where(~held_out))
    margin = F.col("found.margin")
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), known).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    (margin / (margin + 0.01)).alias("score"), F.col("found.rejected").alias("rejected")))


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer passage that stands in more than one document."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best integer inner products for every fiftieth vector."""
    found = exact_search.exact_top_k(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near vectors for every twentieth vector."""
    found = near_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices per document."""
    return (_table(spark, data_dir, "documents").select("doc_id", licence_scan.licences(F.col("text")).alias("x"))
            .select("doc_id", "x.n_words", F.col("x.n_phrases").alias("n_base"), "x.first_word", "x.last_word",
                    F.array_join("x.phrase_labels", ",").alias("base_labels"),
                    F.array_join("x.labels", ",").alias("labels"), "x.score", F.array_join("x.spans", ",").alias("spans")))


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes from each document."""
    taken = mixing.copies_to_take(_table(spark, data_dir, "documents"), mixing.word_count(F.col("text")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document and the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens, with a checksum of each piece's token ids."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), packing.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two folds; ``held_out`` marks the third."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, with digests of the training text and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"))


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-pair tokens of each document, with digests of the ids and of the text decoded from them."""
    tokens = byte_pairs.tokenise(_table(spark, data_dir, "documents"), byte_pairs.default_ranks(), decoded=True)
    return tokens.select("doc_id", (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))

"""The operators applied to whole tables of a folder; each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (
    decontaminate, line_dedup, manifest, mixing, quality, simhash, substring_arrays, substring_trees, token_counts, token_files,
    toxicity, vectors, whitening,
)
from docweave.llm.features import in_fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the lower-case word BPE, and whether they exceed 2,048."""
    return token_counts.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document: SimHash of 4-word shingles, up to 4 bits apart."""
    return simhash.near_duplicate_components(table(spark, folder, "documents"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without lines that 5 documents or more share."""
    result = line_dedup.without_shared_lines(table(spark, folder, "documents"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 35 words that occur again anywhere."""
    result = substring_trees.without_repeated_words(table(spark, folder, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1 takes."""
    return mixing.mix_sources(table(spark, folder, "documents")).drop("version")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one holds."""
    result = substring_arrays.without_repeated_bytes(table(spark, folder, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate groups of the embeddings of each label at cosine 0.93."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, exactly or with up to a tenth of it changed."""
    return decontaminate.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 main components of each embedding, uncorrelated and with variance one."""
    return whitening.whitened_vectors(table(spark, folder, "embeddings"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as files of token ids and reads back where each one lies, with a checksum."""
    return token_files.tokenized_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs that documents belong to the dataset, tried on rows of which a third had their text changed.

    A third of the documents, chosen by their ids, get their text in lower case after the manifest
    is made; ``verified`` is false where that changed anything.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = F.when(in_fold("doc_id", 3, 0), lowered).otherwise(F.col("text"))
    leaves = table(spark, folder, "documents").select(
        "doc_id", "lang", manifest.leaf_hash(*fields, "text").alias("leaf"), manifest.leaf_hash(*fields, seen).alias("seen")
    )
    return manifest.manifest(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_hash("proof").alias("proof_sha256"), manifest.folded("seen", "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""The corpus operators over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import decontamination, language_id, mixing, near_duplicates, passage_quality, quality_rules, repeated_lines, repeated_text, repeated_words, token_counts, token_files, vector_codes
from freightline.llm.learning import held_out
from freightline.llm.storage import share_code, work_folder

#: Byte-level BPE file in the tokenizer folder.
TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact tokens of every document, and whether they exceed 512."""
    return token_counts.token_counts(read(spark, root, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    mixed = mixing.with_copies(read(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to compressed files and describe what reads back."""
    path = work_folder(spark, "tokens")
    token_files.write_tokens(read(spark, root, "documents"), path, tokenizer_path())
    return token_files.token_checksums(spark, path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by attention over its passages."""
    docs = read(spark, root, "documents")
    model = passage_quality.train_quality_model(docs, read(spark, root, "labels"))
    return passage_quality.score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, and whether it reads like the documents labelled as good."""
    docs = read(spark, root, "documents")
    ratios = quality_rules.likelihood_ratios(docs, read(spark, root, "labels").where("quality = 1"))
    return quality_rules.apply_rules(docs, ratios).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by the byte network."""
    docs = read(spark, root, "documents")
    found = language_id.predict_language(docs, language_id.train_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    cut = repeated_text.remove_repeated_text(read(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that are like an earlier line of the corpus."""
    return repeated_lines.without_repeated_lines(read(spark, root, "documents"))


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier document holds."""
    cut = repeated_words.remove_repeated_words(read(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every embedding, and what is lost by it, also by label."""
    codes, books = vector_codes.vector_codes(read(spark, root, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return vector_codes.with_group_error(codes).select("vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))

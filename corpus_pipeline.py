"""From raw documents to token files for training, in five stages.

Each stage takes what the one before kept, as a table with the columns of
``documents``, and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightline.llm import decontamination, language_id, mixing, near_duplicates, token_files
from freightline.llm.queries import read, tokenizer_path
from freightline.llm.storage import share_code, stored, work_folder


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the corpus has."""
    share_code(spark)
    return language_id.keep_readable(docs, language_id.train_language_model(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    share_code(spark)
    return near_duplicates.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources have their share of words."""
    return mixing.mix_sources(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, and list each document's place, tokens and checksum in them."""
    share_code(spark)
    path = work_folder(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_path())
    return token_files.token_checksums(spark, path)


STAGES = [("language", readable), ("near_duplicates", distinct), ("benchmark", without_benchmark), ("mix", mixed), ("tokens", tokenized)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is that of the last one."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

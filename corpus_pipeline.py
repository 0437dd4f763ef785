"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, stored as Parquet, and returns
documents with the columns they came with; the last one returns the places of
their tokens in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm import ngram_join, packing, quality_model, quality_rules, substring_dedup, word_ids
from feedlens.llm.jobs import LEAST_QUALITY, SEQUENCE_TOKENS
from feedlens.sources.lake import read_table, save_table
from feedlens.workspace import run_folder


def whole_texts(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time: larger batches take much memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, does not reject."""
    whole_texts(spark)
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"), run_folder(spark, "good_documents"))
    return docs.where(quality_model.scorer(model)("text") >= LEAST_QUALITY)


def ordinary_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs, quality_rules.language_references(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs: that of the smallest id.

    Each row is judged by its own text, also where ids repeat or are missing.
    """
    whole_texts(spark)
    return ngram_join.one_of_each(docs, run_folder(spark, "one_of_each_group"), width=5, threshold=80)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; one that had nothing else goes.

    Texts that lose nothing stay as they are, white space included.
    """
    whole_texts(spark)
    cleaned = substring_dedup.without_repeats(docs, run_folder(spark, "first_passages"))
    shorter = F.col("__n_removed") > 0
    left = cleaned.where(~shorter | (F.col("__n_removed") < F.col("__n_words")))
    new = {"text": F.when(shorter, F.col("__kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(shorter, F.length("__kept").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumns(new).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    whole_texts(spark)
    definition = word_ids.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, definition, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, run_folder(spark, "packed"))


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", ordinary_prose),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", first_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored and read again."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs

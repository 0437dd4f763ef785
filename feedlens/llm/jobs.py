"""Corpus jobs over a lake root, one for each operator of this package.

Each takes a session and the folder that holds ``documents.parquet`` (``labels``
and ``conversations`` where named) and returns its whole result. Tokenizer
files are read from ``tokenizers``, by default the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm import (byte_bpe, chat_perspectives, dataset_manifest, fingerprints, hard_negatives, id_files,
                          main_text, ngram_join, packing, piece_counts, quality_model, quality_rules, substring_dedup,
                          word_ids)
from feedlens.sources.lake import read_table
from feedlens.workspace import run_folder

SEQUENCE_TOKENS = 2048
#: Documents whose score is lower count as bad.
LEAST_QUALITY = 0.3


def _file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The likelihood that each document is of good quality, learnt from the labelled ones outside the holdout."""
    docs = read_table(spark, root, "documents")
    model = quality_model.train(docs, read_table(spark, root, "labels"), run_folder(spark, "quality_scores"))
    scored = docs.select("doc_id", quality_model.in_holdout(F.col("doc_id")).alias("held_out"),
                         quality_model.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the words that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = substring_dedup.without_repeats(docs, run_folder(spark, "repeats_removed"))
    return cleaned.select("doc_id", F.col("__n_words").alias("n_words"), F.col("__n_removed").alias("n_removed"),
                          F.sha2(F.col("__kept").cast("binary"), 256).alias("kept_sha256"))


def chat_by_participant(spark: SparkSession, root: str) -> DataFrame:
    """Every dialogue rendered once for each participant, with that speaker as the assistant."""
    return chat_perspectives.perspectives(read_table(spark, root, "conversations"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of each piece."""
    definition = word_ids.read_definition(_file(tokenizers, "word_bpe_49k.json"))
    pieces = packing.token_pieces(read_table(spark, root, "documents"), definition, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, run_folder(spark, "packed_sequences"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each text's byte-level tokens and of what they decode to."""
    with open(_file(tokenizers, "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        encoded = byte_bpe.encode_texts(read_table(spark, root, "documents"), f.read())
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each text's fingerprint, and how like it is to an edited text's and to the next document's."""
    return fingerprints.compare_with_next(read_table(spark, root, "documents"))


def word_piece_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The number of words and of longest-match word pieces in each text."""
    definition = word_ids.read_definition(_file(tokenizers, "word_bpe_49k.json"))
    return piece_counts.token_counts(read_table(spark, root, "documents"), definition)


def token_id_files(spark: SparkSession, root: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all token ids to compressed files in document order and summarise each document read back from them."""
    definition = word_ids.read_definition(_file(tokenizers, "word_bpe_49k.json"))
    folder = run_folder(spark, "token_id_files")
    id_files.write_id_files(read_table(spark, root, "documents"), definition, end_id, f"{folder}/files",
                            f"{folder}/stage")
    return id_files.read_id_files(spark, f"{folder}/files") \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of documents that share most of their four-word runs, directly or through others."""
    return ngram_join.linked_documents(read_table(spark, root, "documents"), run_folder(spark, "similar_documents"))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of each document, its distances to its language, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judged(docs, quality_rules.language_references(docs))
    return judged.select("row.doc_id", *judged.columns[1:])


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's proof in the manifest of all, checked against a copy in which some lengths were tampered with.

    In one document of seven, ``n_chars`` of the copy is one more than it was; ``verified`` tells whom the manifest
    finds unchanged.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    first, text = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        "doc_id", "lang", dataset_manifest.row_digest(*first, F.col("n_chars"), text).alias("leaf"),
        F.when(tampered, dataset_manifest.row_digest(*first, F.col("n_chars") + 1, text)).alias("found"))
    proven = dataset_manifest.prove(leaves, "lang", "doc_id", "leaf", run_folder(spark, "manifest_proofs"))
    path = F.col("path")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", dataset_manifest.digest(dataset_manifest.siblings(path)).alias("proof_sha256"),
        dataset_manifest.folded(F.coalesce("found", "leaf"), path).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its nearest rows of the same label.

    Labels of every seventh vector move on by one, which stands in for labels that disagree with the vectors.
    """
    rows = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0, run_folder(spark, "mined_negatives"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = main_text.main_text(read_table(spark, root, "pages"), run_folder(spark, "page_texts"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

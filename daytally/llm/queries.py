"""The corpus operators applied to the stored tables, with their production settings.

Each function takes (spark, tables_dir) and returns one row per document, page or piece.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import (
    alignment,
    exact_dedup,
    html,
    line_dedup,
    lm_scoring,
    manifest,
    minhash,
    mixing,
    packing,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
)
from daytally.session import new_workspace

#: Ends every tokenized document.
END_ID = 2
SEQUENCE_TOKENS = 4096
#: Documents scored below this quality are rejected.
LEAST_QUALITY = 0.3
#: Most tokens of a document that fits a short context.
SHORT_CONTEXT = 512


def _vocabulary(name: str) -> bytes:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def word_tokenizer() -> str:
    return _vocabulary("word_bpe_49k.json").decode()


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    folder = new_workspace(spark, "packing")
    packing.tokenize_documents(_documents(spark, tables), word_tokenizer(), END_ID, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    ).drop("ids").write.parquet(f"{folder}/pieces")
    packed = packing.pack(spark.read.parquet(f"{folder}/pieces"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def shared_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Number of lines each document loses because an earlier one has them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(_documents(spark, tables).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group of each document under equality of its text without white space."""
    groups = exact_dedup.copy_groups(spark, f"{tables}/documents.parquet")
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def close_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(_documents(spark, tables), shingle_words=3, distance=3)
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Documents replicated so that small sources gain and the largest lose weight."""
    return mixing.mix_sources(_documents(spark, tables))


def likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of each document under models that learned from four fifths of them."""
    return lm_scoring.score_documents(_documents(spark, tables), held_out=_fold(5) == 1)


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and of an edited version, and how alike they are."""
    compared = minhash.edited_likeness(_documents(spark, tables))
    return compared.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def labelled_texts(docs: DataFrame, tables: str, usable: Column | None = None) -> DataFrame:
    """Texts of a bounded sample of the documents with a quality label, drawn from those that are usable."""
    labels = docs.sparkSession.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.sample_labelled(docs, labels if usable is None else labels.filter(usable))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document as judged by a classifier fitted to four fifths of the labels."""
    docs = _documents(spark, tables)
    held_out = _fold(5) == 0
    net = quality.fit_on(labelled_texts(docs, tables, ~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), net)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each web page."""
    texts = html.extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses to passages of 100 bytes that occur earlier, and a digest of the rest."""
    kept = suffix_dedup.drop_repeated_passages(_documents(spark, tables), width=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle proof of each document, checked against a copy in which every seventh row has a wrong length."""
    told = [F.col("doc_id"), F.col("source"), F.col("lang")]
    altered = F.col("n_chars") + F.when(_fold(7) == 0, 1).otherwise(0)
    stored, received = (manifest.row_digest(*told, n_chars, F.col("text")) for n_chars in (F.col("n_chars"), altered))
    return manifest.build_manifest(_documents(spark, tables), "doc_id", "lang", stored, received)


def tokenizer_links(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual their links are."""
    vocabularies = _vocabulary("byte_bpe_50k.json").decode(), _vocabulary("piece_bpe_32k.model")
    return alignment.align_tokenizers(_documents(spark, tables), *vocabularies)


def token_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Number of byte-level tokens of each document, and whether it exceeds a short context."""
    counted = token_counts.count_tokens(_documents(spark, tables), _vocabulary("byte_bpe_50k.json").decode())
    return counted.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)

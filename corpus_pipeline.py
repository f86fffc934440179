"""Prepares a document table for training a language model.

The stages, in order: reject documents of low quality, drop lines that an earlier document has,
keep one document of each group of near-duplicates, replicate documents so that sources reach their
target weights, and pack the tokenized rest into sequences. Each stage's result is stored before
the next one reads it, so a lost executor costs at most one stage's unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import line_dedup, mixing, packing, quality, simhash
from daytally.llm.queries import END_ID, LEAST_QUALITY, SEQUENCE_TOKENS, labelled_texts, word_tokenizer
from daytally.session import new_workspace


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones does not reject."""
    net = quality.fit_on(labelled_texts(docs, tables))
    return quality.score_quality(docs, net).filter(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id has too."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows with a null or repeated doc_id are documents of their own. A null id comes after all
    others; of rows with the same id, one stays.
    """
    folder = new_workspace(spark, "near-duplicates")
    # The row numbers are stored, since they can change when the rows are computed again.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words=3, distance=3)
    stay = groups.filter("doc_id._row = component_id._row").select("doc_id._row")
    return rows.join(stay, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in random order, each as often as its source's weight asks."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    return packing.pack_documents(docs, word_tokenizer(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

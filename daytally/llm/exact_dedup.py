"""Groups of documents whose texts are equal apart from white space.

Documents are read as a stream. A keyed state that never expires holds, for each digest seen, the
document that stays and where its content lies (file and row), so later files can be added to an
earlier run's state. The state is kept on disk by RocksDB and saved under the checkpoint folder.
A digest seen again counts as a copy only after its full text has been compared with the text of
the document that stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.text import WHITE_SPACE_RUN, filled
from daytally.session import new_workspace

#: State on disk; without space set aside in advance, which would cost megabytes a partition.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without any white space; null is empty."""
    return F.regexp_replace(filled(text), WHITE_SPACE_RUN, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, number of code points, digest and place of each document."""
    return docs.select(
        "doc_id",
        F.char_length(filled(F.col("text"))).alias("n_chars"),
        digest(normalised(F.col("text"))).alias("digest"),
        F.struct("_metadata.file_path", "_metadata.row_index").alias("place"),
    )


def _best(n_chars: str, doc_id: str, place: str) -> Column:
    """Sort key of the document that stays: longest original text, then smallest id, then place."""
    return F.struct((-F.col(n_chars)).alias("less"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(place).alias("place"))


def record_digests(spark: SparkSession, path: str, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Add the documents at ``path`` that are new since the last call to the state in ``folder``.

    Returns one row per digest: digest, kept (id and place of the document that stays) and the
    number of documents. A call that was interrupted can be repeated.
    """
    earlier = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        # As a pattern, the path may name a single file as well as a folder.
        pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
        # Files copied with their times kept may be much older than those already read.
        arriving = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d").parquet(pattern)
        seen = (
            _located(arriving, digest)
            .groupBy("digest")
            .agg(F.min(_best("n_chars", "doc_id", "place")).alias("kept"), F.count("*").alias("n_docs"))
        )
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(lambda changed, n: changed.write.mode("overwrite").parquet(f"{folder}/digests/part={n}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    schema = "digest binary, kept struct<less int, no_id boolean, doc_id bigint, place struct<file_path string, row_index bigint>>, n_docs bigint, part int"
    changes = spark.read.schema(schema).parquet(f"{folder}/digests")
    return changes.groupBy("digest").agg(F.max_by("kept", "part").alias("kept"), F.max("n_docs").alias("n_docs"))


def copy_groups(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the documents (doc_id, text) stored as Parquet at ``path`` by equal text.

    Texts are equal when the same after removing all white space; null counts as empty. Of each
    group, the document with the most code points stays, then the one with the smallest doc_id.
    Returns a row per document: doc_id, digest, keep_id, group_size and kept. Rows that repeat a
    doc_id are separate documents, told apart by their place in the files. ``digest`` maps the
    normalised text to a key; texts that share a key without being equal are told apart.
    """
    folder = new_workspace(spark, "exact-dedup")
    record_digests(spark, path, folder, digest).write.parquet(f"{folder}/kept")
    known = spark.read.parquet(f"{folder}/kept")

    docs = spark.read.parquet(path)
    _located(docs, digest).join(known, "digest").select(
        "doc_id", "n_chars", "digest", "place", "kept", "n_docs"
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    alone, several = members.filter("n_docs = 1"), members.filter("n_docs > 1")

    texts = docs.select(F.struct("_metadata.file_path", "_metadata.row_index").alias("place"), normalised(F.col("text")).alias("body"))
    texts.join(several, "place").write.parquet(f"{folder}/bodies")  # read twice
    bodies = spark.read.parquet(f"{folder}/bodies")
    stays = bodies.filter(F.col("place") == F.col("kept.place")).select(F.col("place").alias("kept_place"), F.col("body").alias("kept_body"))
    compared = bodies.join(stays, F.col("kept.place") == F.col("kept_place"))
    same = F.col("body") == F.col("kept_body")
    checked = compared.select(
        "doc_id", "n_chars", "digest", "place", "kept", "n_docs", same.alias("same"), F.when(~same, F.col("body")).alias("other_body")
    )
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")

    # Documents that share a digest but not the text: group them by the text itself.
    others = checked.filter("not same")
    regrouped = others.groupBy("other_body").agg(F.min(_best("n_chars", "doc_id", "place")).alias("first"), F.count("*").alias("n"))
    other_groups = others.join(regrouped, "other_body").select(
        "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("place") == F.col("first.place")).alias("kept")
    )
    misplaced = others.groupBy(F.col("digest").alias("_digest")).agg(F.count("*").alias("n_other"))
    copies = checked.filter("same").join(F.broadcast(misplaced) if not others.head(1) else misplaced, F.col("digest") == F.col("_digest"), "left")
    size = (F.col("n_docs") - F.coalesce("n_other", F.lit(0))).alias("group_size")
    columns = ["doc_id", "digest", F.col("kept.doc_id").alias("keep_id")]
    here = (F.col("place") == F.col("kept.place")).alias("kept")
    return (
        alone.select(*columns, F.col("n_docs").alias("group_size"), F.lit(True).alias("kept"))
        .union(copies.select(*columns, size, here))
        .union(other_groups)
    )

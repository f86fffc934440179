"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import WHITE_SPACE, ascii_lower, filled
from daytally.session import checkpoint_root


def _keys(lines: Column, min_chars: int) -> Column:
    """(position, two hashes) of each line's normalised form, for forms of at least ``min_chars``.

    Two 64-bit hashes with different seeds make one 128-bit key.
    """
    keys = F.transform(
        lines, lambda line, i: F.struct(i.alias("at"), ascii_lower(F.btrim(line, F.lit(WHITE_SPACE))).alias("key"))
    )
    long_enough = F.filter(keys, lambda k: F.char_length(k["key"]) >= min_chars)
    return F.transform(
        long_enough,
        lambda k: F.struct(k["at"].alias("at"), F.xxhash64(k["key"]).alias("h1"), F.xxhash64(F.lit(1), k["key"]).alias("h2")),
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, max_documents: int = 1) -> DataFrame:
    """Drop lines found in more than ``max_documents`` documents, except in the smallest doc_id.

    ``docs`` has doc_id and text; other columns pass through. Lines are compared without outer
    white space and with A-Z lower-cased; shorter ones than ``min_chars`` characters always stay.
    Kept lines are joined again in order as ``text``. Adds ``n_lines`` (before dropping) and
    ``n_dropped``. Null text is one empty line. Rows that repeat a doc_id count as one document
    and are treated alike; rows with a null doc_id are returned with nothing dropped.
    """
    checkpoint_root(docs.sparkSession)
    lines = F.split(filled(F.col("text")), "\n")
    placed = (
        docs.filter("doc_id is not null")
        .select("doc_id", F.inline(_keys(lines, min_chars)))
    )
    # Minimum and maximum tell whether a line has a second document without listing its documents.
    found_in = F.count_distinct("doc_id") > max_documents if max_documents > 1 else F.min("doc_id") < F.max("doc_id")
    shared = (
        placed.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("first_id"), found_in.alias("shared"))
        .filter("shared")
        .drop("shared")
        .checkpoint()
    )
    dropped = (
        placed.join(shared, ["h1", "h2"])
        .filter("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("_dropped"))
        .withColumnRenamed("doc_id", "_id")
    )
    split = docs.join(dropped, docs["doc_id"] == dropped["_id"], "left").withColumn("_lines", lines)
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.array_except(every, F.coalesce("_dropped", F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    result = split.withColumns(
        {"text": text, "n_lines": F.size("_lines").cast("long"), "n_dropped": (F.size("_lines") - F.size(kept)).cast("long")}
    )
    return result.select(*docs.columns, "n_lines", "n_dropped")

"""Header CSV files: inferred reads, typed reads, exact exports and parsing of delivered lines."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.functions import csvtext
from daytally.functions.time import utc_text
from daytally.schemas import CSV_HEADER, TRANSACTION_SCHEMA
from daytally.session import stored
from daytally.sources import fs

# Reader options that give exported values back unchanged: nothing is trimmed, records may span
# lines, and times are UTC text with six fraction digits.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
#: Row numbers within a partition are the low bits of ``monotonically_increasing_id``.
_ROW_BITS = (1 << 33) - 1


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV; types are inferred from the data unless a schema is given."""
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def _header(columns: list[str]) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' if re.search(r'[,"\s]', c) else c for c in columns)


def csv_line(df: DataFrame) -> Column:
    """Each row as one CSV record: null is empty, empty text is a pair of quotes."""
    fields = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            value = utc_text(value)
        elif isinstance(f.dataType, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
            value = F.when(value.rlike(r'^\z|^\s|\s\z|[,"\r\n]'), quoted).otherwise(value)
        fields.append(F.coalesce(value.cast("string"), F.lit("")))
    return F.concat_ws(",", *fields)


def write_csv(df: DataFrame, folder: str) -> None:
    """Export rows as header CSV files that read back unchanged, replacing the previous export.

    Each file starts with a header line, and a table without rows gives a file with that line alone. The
    files are written beside ``folder`` and take its place together. An earlier export is not
    deleted: it is set aside as ``<folder>.replaced-<id>``.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    line = csv_line(df)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)) == 0
    headed = F.when(first, F.concat(F.lit(_header(df.columns) + "\n"), line)).otherwise(line)
    staged = f"{folder}.staged-{uuid.uuid4().hex}"
    df.select(headed.alias("value")).write.option("lineSep", "\n").text(staged)
    if fs.data_files(spark, staged)[1] == 0:
        header = spark.createDataFrame([(_header(df.columns),)], "value string").coalesce(1)
        header.write.mode("append").text(staged)
    fs.replace_folder(spark, staged, folder)


def read_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an export with the schema of the rows written."""
    # An unquoted empty field is read as the null text, which must differ from every real value.
    return spark.read.options(**EXACT_CSV_OPTIONS, nullValue=uuid.uuid4().hex).schema(schema).csv(folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as (file_name, line_no, line).

    Large files are read in blocks by many tasks. The lines are stored with their place in the block,
    and each line's number follows from the numbers of lines in the blocks before. The blocks are few and
    stored too: Spark then sends them to the lines, which it would shuffle to join blocks of unknown size.
    """
    block = ["file_name", "block"]
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    placed = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = stored(placed, "lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*block)
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(stored(blocks, "line_blocks"), block).select("file_name", number.alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse delivered lines.

    Returns every input line with ``file_name``, ``line_no``, ``line``, ``kind`` ('header',
    'blank' or 'data'), the five typed fields and ``reason`` (null when a data line parses,
    else 'bad_quoting', 'field_count', 'bad_amount' or 'bad_timestamp').

    The work is split into projections that each evaluate every regular expression once: a
    line is matched against the five-field shape, a matching line is split into its fields in
    one more pass, and only lines that do not match are checked for their quoting. When the
    input has fewer partitions than the cluster has cores (one small file), the lines are
    spread out first, since parsing is the costly step.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    text = csvtext.strip_cr(F.col("line"))
    stage0 = lines.select("file_name", "line_no", "line", text.alias("_text")).select(
        "*", csvtext.has_five_fields(F.col("_text")).alias("_five")
    )
    stage1 = stage0.select(
        "*",
        F.when(F.col("_five"), F.lit(True)).otherwise(csvtext.is_well_quoted(F.col("_text"))).alias("_quoted"),
        F.when(F.col("_five"), F.regexp_extract_all("_text", F.lit(csvtext.FIELD_TOKEN), 1)).alias("_fields"),
    ).select("*", *[F.coalesce(F.col("_fields")[i], F.lit("")).alias(f"_raw{i}") for i in range(5)])
    stage2 = stage1.select(
        "file_name",
        "line_no",
        "line",
        (F.col("_text") == F.lit("")).alias("_blank"),
        "_quoted",
        "_five",
        *[csvtext.unquote(F.col(f"_raw{i}")).alias(name) for i, name in enumerate(csvtext.FIELD_NAMES)],
    )
    parts = csvtext.timestamp_parts(F.col("timestamp"))
    stage3 = stage2.select(
        "*",
        csvtext.parse_amount(F.col("amount")).alias("_amount"),
        *[c.alias(f"_{n}") for n, c in parts.items()],
    )
    ts = csvtext.timestamp_from_parts(
        F.col("_ts_ok"), F.col("_ts_date"), F.col("_ts_clock"), F.col("_ts_frac"), F.col("_ts_zone")
    )
    stage4 = stage3.select("*", ts.alias("_timestamp"))
    kind = (
        F.when(F.col("line_no") == F.lit(1), F.lit("header"))
        .when(F.col("_blank"), F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    reason = (
        F.when(~F.col("_quoted"), F.lit("bad_quoting"))
        .when(~F.col("_five"), F.lit("field_count"))
        .when(F.col("amount").isNotNull() & F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(F.col("timestamp").isNotNull() & F.col("_timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return stage4.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        "transaction_id",
        "customer_id",
        F.col("_amount").alias("amount"),
        F.col("_timestamp").alias("timestamp"),
        "merchant",
        F.when(kind == F.lit("data"), reason).alias("reason"),
    )


PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f.name, f.dataType) for f in TRANSACTION_SCHEMA.fields]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def outcome(classified: DataFrame) -> Column:
    """'parsed', 'rejected' or 'skipped' (header and blank lines) for each classified line."""
    return (
        F.when(F.col("kind") != F.lit("data"), F.lit("skipped"))
        .when(F.col("reason").isNull(), F.lit("parsed"))
        .otherwise(F.lit("rejected"))
    )


def write_split(classified: DataFrame, folder: str, batch_id: int | None = None) -> dict[str, int]:
    """Write parsed and rejected lines in one pass, one sub-folder per outcome.

    Parsed lines keep their typed fields and drop the text; rejected lines keep the text and
    reason. ``batch_id`` numbers the delivery that the lines came in, in a column of that name.
    Returns the number of lines of each outcome.
    """
    from pyspark.sql import Observation

    obs = Observation("split")
    out = classified.withColumn("outcome", outcome(classified))
    parsed = F.col("outcome") == F.lit("parsed")
    rejected = F.col("outcome") == F.lit("rejected")
    rows = out.select(
        "file_name",
        "line_no",
        F.when(rejected, F.col("line")).alias("line"),
        *[F.when(parsed, F.col(c)).alias(c) for c in csvtext.FIELD_NAMES],
        "reason",
        "outcome",
        *([] if batch_id is None else [F.lit(batch_id).cast("long").alias("batch_id")]),
    ).observe(obs, F.count_if(parsed).alias("parsed"), F.count_if(rejected).alias("rejected"))
    rows.where(F.col("outcome") != F.lit("skipped")).write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    got = obs.get
    return {"parsed": int(got.get("parsed", 0) or 0), "rejected": int(got.get("rejected", 0) or 0)}


def file_report(classified: DataFrame) -> DataFrame:
    """Per delivered file: lines, header check, line endings, blank, parsed and rejected lines."""
    header_text = csvtext.strip_cr(csvtext.strip_bom(F.col("line")))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, header_text == F.lit(CSV_HEADER))), F.lit(False)
        ).alias("header_ok"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNull()).alias("parsed_lines"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNotNull()).alias("rejected_lines"),
    )


def stage_lines_as_files(lines: DataFrame, folder: str) -> str:
    """Write delivered lines back as text files, one folder per delivered file, lines in order.

    Each file's lines are shuffled to one task and sorted by line number, so the written text
    equals the delivered file. Returns the folder written.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .option("lineSep", "\n")
        .text(folder)
    )
    return folder

"""The keyed serving table of daily totals.

The key is declared when the table is created. Loads upsert: a key in the incoming rows takes the incoming
value, a key absent from them keeps its row, and nothing is deleted.

Rows lie in buckets, chosen by a hash of the key or by transaction date and hash. A load stores the buckets that
its rows touch as the next version, and the other buckets stay where they are::

    <table>/definition.json                         key, columns and buckets
    <table>/version=<number>/bucket=<name>/*.parquet
    <table>/load=<number>/*.parquet                 a version that waits to be merged into the buckets

A bucket's rows at a version are in its last folder up to that version. Many small loads in a row can wait beside the
buckets: readers merge what waits, and one load in many stores the buckets anew. Spark writes a version beside the table,
and one rename publishes it, so readers never see half a load and a failed load changes nothing. One load at a
time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.operators.compare import diff_keyed
from daytally.schemas import DAILY_KEY, SERVING_SCHEMA
from daytally.sources import fs, snapshots


class KeyViolation(ValueError):
    """Incoming rows repeat a key of the keyed table."""


@dataclass(frozen=True)
class LoadResult:
    version: int
    loaded_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class Definition:
    """What a table declares: its columns, its key and how rows are dealt to buckets."""

    schema: T.StructType
    key: list[str]
    buckets: int
    by_date: bool

    def bucket(self) -> Column:
        """Name of the bucket of a row; null when a part of the key is null."""
        name = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("string")
        if self.by_date:
            name = F.concat_ws("_", F.col("transaction_date").cast("string"), name)
        complete = F.lit(True)
        for part in self.key:
            complete = complete & F.col(part).isNotNull()
        return F.when(complete, name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by name and cast each to its type (double totals to float)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def definition(spark: SparkSession, table: str) -> Definition:
    stored = json.loads(fs.read_text(spark, f"{table}/definition.json"))
    return Definition(T.StructType.fromJson(stored["schema"]), stored["key"], stored["buckets"], stored["by_date"])


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType = SERVING_SCHEMA,
    key: Sequence[str] = DAILY_KEY,
    initial: DataFrame | None = None,
    partition_by_date: bool = False,
    buckets: int | None = None,
) -> bool:
    """Create the keyed table with its declared key if it does not exist.

    The containing folder is created when absent. ``initial`` optionally gives the rows of the first version, with
    complete keys that do not repeat; an existing table is left untouched. Returns True when created.

    A task writes one bucket, so ``buckets`` should keep each within some hundred megabytes: 32 by default, or 1
    per date with ``partition_by_date``, which suits loads that touch few of many dates.
    """
    if fs.exists(spark, f"{table}/definition.json"):
        return False
    made = Definition(schema, list(key), buckets or (1 if partition_by_date else 32), partition_by_date)
    if initial is not None and not versions(spark, table):
        rows = conform(initial, schema).withColumn("bucket", made.bucket())
        _publish(spark, table, made, rows.repartition("bucket"), [])
    # The definition comes last: without it the table does not exist yet.
    stored = {"schema": schema.jsonValue(), "key": made.key, "buckets": made.buckets, "by_date": made.by_date}
    fs.mkdirs(spark, table)
    return fs.write_new_file(spark, f"{table}/.{uuid.uuid4().hex}", f"{table}/definition.json", json.dumps(stored))


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the table's versions, one for each load, in ascending order."""
    return sorted(int(name.split("=")[1]) for name in fs.list_names(spark, table) if name.startswith(("version=", "load=")))


def waiting_loads(spark: SparkSession, table: str, version: int | None = None) -> list[str]:
    """Folders of the loads that are not merged into the buckets at a version, the latest by default."""
    numbers: dict[str, list[int]] = {"version": [], "load": []}
    for kind, _, number in (name.partition("=") for name in fs.list_names(spark, table)):
        if kind in numbers and (version is None or int(number) <= version):
            numbers[kind].append(int(number))
    merged = max(numbers["version"], default=-1)
    return [f"{table}/load={number}" for number in sorted(numbers["load"]) if number > merged]


def bucket_folders(spark: SparkSession, table: str, version: int | None = None) -> dict[str, str]:
    """The folder that holds each bucket's rows at a version, the latest by default."""
    made = definition(spark, table)
    found: dict[str, str] = {}
    for number in reversed(versions(spark, table)):
        if version is None or number <= version:
            for name in fs.list_names(spark, f"{table}/version={number}"):
                if name.startswith("bucket="):
                    found.setdefault(name[7:], f"{table}/version={number}/{name}")
            if not made.by_date and len(found) == made.buckets:
                break
    return found


def _read(spark: SparkSession, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
    paths = list(folders)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _with_load(spark: SparkSession, table: str, made: Definition, folders: Iterable[str], waiting: list[str]) -> DataFrame:
    """Rows of bucket folders and of waiting loads with the number of their ``load``, which is -1 in buckets."""
    rows = _read(spark, made.schema, folders).withColumn("load", F.lit(-1).cast("long"))
    if not waiting:
        return rows
    schema = T.StructType([*made.schema.fields, T.StructField("load", T.LongType())])
    return rows.unionByName(spark.read.option("basePath", table).schema(schema).parquet(*waiting))


def _last_values(made: Definition) -> list[Column]:
    return [F.max_by(c, "load").alias(c) for c in made.schema.names if c not in made.key]


def read_table(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    made, folders = definition(spark, table), bucket_folders(spark, table, version).values()
    waiting = waiting_loads(spark, table, version)
    if not waiting:
        return _read(spark, made.schema, folders)
    return _with_load(spark, table, made, folders, waiting).groupBy(*made.key).agg(*_last_values(made)).select(*made.schema.names)


def _publish(spark: SparkSession, table: str, made: Definition, rows: DataFrame, touched: Iterable[str]) -> int:
    """Store rows, which are all that their buckets hold from now on, as the next version.

    Touched buckets without rows become empty.
    """
    number = max(versions(spark, table), default=-1) + 1
    written = f"{table}/_{uuid.uuid4().hex}"
    fs.mkdirs(spark, written)
    ordered = rows.sortWithinPartitions("bucket", *made.key)
    ordered.write.mode("append").partitionBy("bucket").parquet(written)
    for bucket in touched:
        fs.mkdirs(spark, f"{written}/bucket={bucket}")
    fs.publish_folder(spark, written, f"{table}/version={number}")
    return number


def upsert(
    spark: SparkSession, table: str, incoming: DataFrame, rejects: str | None = None, most_waiting: int = 0
) -> LoadResult:
    """Upsert ``incoming`` into the keyed table and publish the touched buckets as a new version.

    While fewer than ``most_waiting`` loads wait to be merged into the buckets, this one only joins them. That suits
    many small loads, each of which would otherwise store most of the table anew.

    Incoming rows with a null key part are not loaded; they are written to the ``rejects`` table when one is
    given. A key repeated among incoming rows refuses the whole load with ``KeyViolation`` before anything is
    published. ``incoming`` is read more than once, so pass a stored table rather than an expensive computation.
    """
    made = definition(spark, table)
    rows = conform(incoming, made.schema).withColumn("bucket", made.bucket())
    per_key = rows.groupBy("bucket", *made.key).agg(F.count("*").alias("n"))
    # One row per bucket comes to the driver.
    counts = per_key.groupBy("bucket").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("repeats")).collect()
    touched = {r["bucket"]: r["n"] for r in counts if r["bucket"] is not None}
    rejected = sum(r["n"] for r in counts if r["bucket"] is None)
    repeats = sum(r["repeats"] for r in counts if r["bucket"] is not None)
    if repeats:
        raise KeyViolation(f"{repeats} keys occur more than once in the incoming rows")
    if rejects is not None:
        refused = rows.filter(F.col("bucket").isNull()).drop("bucket")
        snapshots.write_snapshot(refused, rejects, mode="overwrite", metadata={"reason": "null key"})

    number = max(versions(spark, table), default=-1) + 1
    accepted = rows.filter(F.col("bucket").isNotNull()).drop("bucket")
    waiting = waiting_loads(spark, table)
    if len(waiting) < most_waiting:
        written = f"{table}/_{uuid.uuid4().hex}"
        accepted.write.parquet(written)
        fs.publish_folder(spark, written, f"{table}/load={number}")
        return LoadResult(number, loaded_rows=sum(touched.values()), rejected_rows=rejected)

    folders, buckets = bucket_folders(spark, table), set(touched)
    if waiting:
        buckets |= {b for (b,) in _read(spark, made.schema, waiting).select(made.bucket()).distinct().collect()}
    current = _with_load(spark, table, made, [folders[b] for b in buckets if b in folders], waiting)
    both = current.unionByName(accepted.withColumn("load", F.lit(number).cast("long"))).withColumn("bucket", made.bucket())
    # Whole buckets go to a task, so that neither the merge nor the write needs another shuffle.
    merged = both.repartition(max(1, len(buckets)), "bucket").groupBy("bucket", *made.key).agg(*_last_values(made))
    version = _publish(spark, table, made, merged, buckets)
    return LoadResult(version, loaded_rows=sum(touched.values()), rejected_rows=rejected)


def rebuild_days(spark: SparkSession, table: str, totals: DataFrame) -> int:
    """Replace every day that ``totals`` covers by exactly its rows; return the new version.

    Other days keep their rows. Totals with a null key part are left out. Earlier versions stay readable, and a
    failed rebuild publishes nothing.
    """
    made = definition(spark, table)
    rows = conform(totals, made.schema).dropna(subset=made.key)
    days = rows.select("transaction_date").distinct()
    folders, waiting = bucket_folders(spark, table), waiting_loads(spark, table)
    if made.by_date and not waiting:
        covered = {str(day) for (day,) in days.collect()}  # calendar days
        folders = {b: folder for b, folder in folders.items() if b.split("_")[0] in covered}
    stored = read_table(spark, table) if waiting else _read(spark, made.schema, folders.values())
    kept = stored.join(days, "transaction_date", "left_anti")
    rebuilt = rows.unionByName(kept).withColumn("bucket", made.bucket())
    return _publish(spark, table, made, rebuilt.repartition("bucket"), folders)


def changes(spark: SparkSession, table: str, before: int, after: int | None = None) -> DataFrame:
    """Label every key 'inserted', 'updated', 'unchanged' or 'removed' between two versions of the table.

    Only buckets whose content differs are joined. The others are those that no load between the versions has
    stored anew, and those whose rows have the same number and checksum.
    """
    made = definition(spark, table)
    (value,) = [c for c in made.schema.names if c not in made.key]
    if waiting_loads(spark, table, before) or waiting_loads(spark, table, after):  # in no bucket yet
        return diff_keyed(read_table(spark, table, before), read_table(spark, table, after), made.key, value)
    old, new = bucket_folders(spark, table, before), bucket_folders(spark, table, after)
    stored_anew = {b for b in old.keys() | new.keys() if old.get(b) != new.get(b)}

    def read(folders: dict[str, str], buckets: Iterable[str]) -> DataFrame:
        return _read(spark, made.schema, [folders[b] for b in sorted(buckets) if b in folders])

    sides = read(old, stored_anew).withColumn("_side", F.lit(-1)).unionByName(
        read(new, stored_anew).withColumn("_side", F.lit(1))
    )
    # Keys do not repeat, so equal rows of the two sides cancel each other in the checksum.
    sums = sides.groupBy(made.bucket().alias("bucket")).agg(
        F.sum("_side").alias("rows"), F.bit_xor(F.xxhash64(*made.schema.names)).alias("checksum")
    )
    differ = {r["bucket"] for r in sums.filter("rows != 0 or checksum != 0").collect()}
    same = read(new, new.keys() - differ)
    joined = diff_keyed(read(old, differ), read(new, differ), made.key, value)
    first, last = joined.columns[-2:]
    unchanged = same.select(*made.key, F.lit("unchanged").alias("status"), F.col(value).alias(first), F.col(value).alias(last))
    return joined.unionByName(unchanged)


def lookup(df: DataFrame, **key_values) -> DataFrame:
    """Rows whose key columns equal the given values exactly, in transaction_date order."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond).orderBy("transaction_date")


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in the given order (any n rows without one)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)

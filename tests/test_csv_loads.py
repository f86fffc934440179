"""Folders of CSV files, made up for these tests, loaded one after another."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from daytally.plans import loads
from daytally.schemas import CSV_HEADER
from daytally.sources import csvfiles

DAY = dt.date(2024, 1, 1)
FIRST = ["t1,C1,10,2024-01-01T12:00:00Z,M", "t2,C2,5,2024-01-01T12:00:00Z,M", "broken", "t3,C1,1,2024-01-01,M"]
SECOND = ["t1,C1,3,2023-12-31T09:00:00Z,M", "t4,C1,2.5,2024-01-01,M", "t2,C2,-5,2024-01-01,M"]


def deliver(folder: str, *files: list[str]) -> str:
    Path(folder).mkdir()
    for i, lines in enumerate(files):
        Path(folder, f"{i}.csv").write_text("\r\n".join([CSV_HEADER, *lines]) + "\r\n")
    return folder


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_line_numbers_of_a_file_read_in_blocks(spark, scratch):
    Path(scratch, "in").mkdir()
    Path(scratch, "in", "long.csv").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = csvfiles.read_lines(spark, f"{scratch}/in")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.count() == 5000
    assert lines.where("line_no != cast(line as long)").count() == 0


def test_numbered_lines_are_not_shuffled(spark, scratch):
    """Also for files without lines."""
    for name, lines in (("some", ["a", "", "b"]), ("none", [])):
        Path(scratch, name).mkdir()
        Path(scratch, name, "file.csv").write_text("".join(f"{line}\n" for line in lines))
        numbered = csvfiles.read_lines(spark, f"{scratch}/{name}")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert rows(numbered.select("line_no", "line")) == list(enumerate(lines, 1))


def test_folder_goes_through_the_whole_pipeline(spark, scratch):
    folder = deliver(f"{scratch}/in", FIRST)
    out = loads.run_pipeline(spark, csvfiles.read_lines(spark, folder), f"{scratch}/tables")
    assert rows(out) == [("C1", DAY, 11.0), ("C2", DAY, 5.0)]

"""Where jobs keep the tables and checkpoints they write.

Jobs that store intermediate tables put them under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted driver can reach them. Each
call takes a new sub-folder, so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. Only on a local master, where every task
    runs on this machine, is a private temporary folder taken when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="daytally-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/daytally/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written and read back, so that Spark knows their size when it joins them."""
    folder = new_workspace(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

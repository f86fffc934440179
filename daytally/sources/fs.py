"""Small file-system operations through Hadoop's FileSystem API, so paths need not be local."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession


@functools.cache
def _path_class(jvm):
    # Finding a class by its package takes longer than most calls here.
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(spark._jvm)(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_file(
    spark: SparkSession, tmp_path: str, final_path: str, text: str, modified_ms: int | None = None
) -> bool:
    """Write ``text`` to a hidden temporary file, then rename it to ``final_path``.

    Returns False, leaving the temporary file, when ``final_path`` already exists: the
    caller lost a race for that name.
    """
    fs, tmp = _fs(spark, tmp_path)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if modified_ms is not None:
        fs.setTimes(tmp, modified_ms, -1)
    final = _path(spark, final_path)
    if fs.exists(final):
        return False
    return bool(fs.rename(tmp, final))


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total bytes of the data files under a folder, hidden files excluded."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return 0, 0
    files = fs.listFiles(p, True)
    n = size = 0
    while files.hasNext():
        st = files.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        n += 1
        size += st.getLen()
    return n, size


def replace_folder(spark: SparkSession, new: str, folder: str) -> None:
    """Move the folder ``new`` to ``folder``; what was there moves to ``<folder>.replaced-<id>``."""
    fs, target = _fs(spark, folder)
    if fs.exists(target) and not fs.rename(target, _path(spark, f"{folder}.replaced-{uuid.uuid4().hex}")):
        raise OSError(f"cannot set {folder} aside")
    if not fs.rename(_path(spark, new), target):
        raise OSError(f"cannot move {new} to {folder}")


def publish_folder(spark: SparkSession, written: str, folder: str) -> None:
    """Rename a folder to its final name, which must be free."""
    fs, target = _fs(spark, folder)
    if fs.exists(target) or not fs.rename(_path(spark, written), target):
        raise OSError(f"cannot publish {folder}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run has made itself."""
    fs, p = _fs(spark, folder)
    if not fs.delete(p, True):
        raise OSError(f"cannot remove {folder}")

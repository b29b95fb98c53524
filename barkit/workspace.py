"""Where jobs write the tables they produce.

Jobs write their outputs into fresh folders below the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local session without the setting gets a private folder
under the system temporary directory; a cluster session without it is an
error, since a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    value = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    value = tempfile.mkdtemp(prefix="barkit-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set(_CONF_KEY, value)
    return value


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one job's outputs, below the shared folder.

    The folder itself is not created, so writers can use the default
    error-if-exists mode and never replace anything.
    """
    base = shared_dir(spark)
    return f"{base}/barkit/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none when it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears at ``path`` whole or not at all."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.draft")
    out = fs.create(draft)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} was published by another writer")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)

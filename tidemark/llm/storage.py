"""Shared storage for intermediate tables and for binary files written by tasks.

Everything lands under the session's shared root (see :mod:`tidemark.session`), so a lost
executor or a retried task never takes the only copy of a result with it.
"""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a frame that reads it back.

    Cuts lineage, so later steps start from stored rows instead of repeating the work.
    """
    path = new_run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that serves ``uri`` and the path inside it (plain paths are local)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)

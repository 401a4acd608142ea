"""Session settings and the shared storage root.

Jobs that write (history tables, run logs, exports) put their output under one root folder.
On a cluster that folder must be shared storage, so it is taken from the session:

1. ``spark.tidemark.warehouse`` if set, else
2. ``<spark.checkpoint.dir>/tidemark`` (the folder the cluster names for lineage cuts).

``local_session`` is for tests and single-machine runs; it only fills settings that are unset.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.tidemark.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for tests and small runs, with a scratch checkpoint folder if none is set."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidemark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, scratch)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, scratch: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one under ``scratch`` only when unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if scratch is None:
        import tempfile

        scratch = tempfile.mkdtemp(prefix="tidemark-")
    path = os.path.join(scratch, "checkpoints")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def apply_defaults(spark: SparkSession) -> None:
    """Pin UTC and adaptive execution on a session the caller built."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(key, value)


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder jobs write under; see the module docstring."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder before running jobs that write"
        )
    return checkpoint.rstrip("/") + "/tidemark"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the warehouse root for one job invocation."""
    return fresh_folder(f"{warehouse_root(spark)}/{name}")


def fresh_folder(parent: str, label: str | None = None) -> str:
    """A new, unused folder below ``parent`` (``label=<id>`` when a label is given).

    Jobs write every output into a folder of their own and never overwrite or delete a path
    they were handed, so a rerun or a concurrent reader never loses data it relies on.
    """
    name = uuid.uuid4().hex
    # Labelled values start with a letter so partition discovery always reads them as text.
    return f"{parent.rstrip('/')}/{label}=v{name}" if label else f"{parent.rstrip('/')}/{name}"


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str | StructType) -> DataFrame:
    """A frame over a few rows that the driver already holds, such as log entries.

    Its rows are part of the plan, so writing or joining them starts no Python worker.
    """
    kind = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    plain = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    columns = list(zip(*[[plain(v) for v in row] for row in rows])) or [[]] * len(kind)
    arrow = to_arrow_schema(kind)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow), kind)


def checkpointed(df):
    """Materialise ``df`` in the session's checkpoint folder and return a frame reading it.

    Loops that derive each step from the last (a tree walked level by level) use it so that
    every step starts from stored rows instead of recomputing the whole chain; a reliable
    checkpoint in shared storage survives the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get(CHECKPOINT_CONF, None)
        if not folder:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)

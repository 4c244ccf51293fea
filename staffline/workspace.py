"""Where jobs keep their tables and checkpoints.

Jobs that write (weekly loads, materialised models, archives, streams) place their catalog
database and streaming checkpoints under one shared folder: the session's
``spark.checkpoint.dir``, which on a cluster points at storage every executor can reach.
Only when the session names none (a local run or a test) is a fresh local folder created.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only when none is configured.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so an unset folder is
    given to the context with ``setCheckpointDir``, where later calls find it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="staffline-")
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/staffline/{job}/{uuid.uuid4().hex}"


def run_database(spark: SparkSession, job: str) -> str:
    """Create a catalog database for one run of ``job`` and return its name.

    Tables created in it are managed, so dropping a partition also removes its files.
    """
    name = re.sub(r"[^a-z0-9_]", "_", f"staffline_{job}_{uuid.uuid4().hex[:12]}".lower())
    location = run_folder(spark, job)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder so later steps do not recompute it.

    Uses a reliable checkpoint, which survives the loss of executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Folders written by ``spooled`` in the innermost open block of ``intermediate_files``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def intermediate_files(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate files that jobs write inside the block once it ends, also after an error.

    Results are computed late and may still read those files, so write or collect them inside the block.
    Catalog databases stay: they hold the tables that jobs publish.
    """
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def spooled(df: DataFrame, job: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Cuts lineage like ``cut_lineage`` but computes the frame a single time (a checkpoint computes it
    twice unless it is cached), and the files outlive any executor. They stay until removed, which
    ``intermediate_files`` does for a whole job.
    """
    path = run_folder(df.sparkSession, job)
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

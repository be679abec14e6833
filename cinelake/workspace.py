"""Where jobs put the files and tables they write.

A job that stores something (a Parquet dataset, a catalog table, a streaming
checkpoint) gets a fresh run folder and a fresh catalog database, so two runs
never overwrite each other's output while a caller still reads it.

The run folder lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared filesystem that
every executor reaches.  Only a local-mode session without that setting gets a
private temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, setting one up in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on a shared "
        "filesystem (HDFS, S3, GCS, ...) so job output survives executor loss"
    )


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session for a block of statements, then restore the caller's."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Run:
    """One job run: a folder for files and a catalog database for tables."""

    path: str
    database: str

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_run(spark: SparkSession, label: str) -> Run:
    """Create a run folder and a database located inside it."""
    tag = uuid.uuid4().hex[:12]
    path = f"{shared_root(spark)}/runs/{label}-{tag}"
    database = f"{label}_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/warehouse'")
    return Run(path=path, database=database)

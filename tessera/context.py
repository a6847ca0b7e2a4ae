"""Session-level helpers: where jobs keep the tables they write, and how inputs are found.

Jobs never use a machine-local temporary folder. Intermediate and output tables go under the
shared folder that the cluster names in ``spark.checkpoint.dir``, in a fresh sub-folder per run,
so that a lost executor can be replaced and re-read what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files that a task writes side by side when its rows go to several folders.
OPEN_FILES = 64


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder that every executor can reach. Only a session
    running in local mode, where driver and executors share one machine, gets a fresh folder of
    its own when the setting is missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tessera-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tessera/{job}-{uuid.uuid4().hex[:12]}"


def size_limit(spark: SparkSession, name: str, default: int) -> int:
    """The limit ``name`` of a checked broadcast: the session setting ``spark.tessera.<name>``
    when it is set, else ``default``. On a cluster, size these to executor memory."""
    value = spark.conf.get(f"spark.tessera.{name}", None)
    return default if value is None else int(value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_folders(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet with a folder for each value of ``partition_by``.

    A task keeps the files of up to :data:`OPEN_FILES` folders open; only beyond that are its rows sorted by folder.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(max(int(before), OPEN_FILES)))
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    This cuts the lineage (a retry re-reads the files instead of recomputing the plan) and gives
    the optimizer a real size for the next join.
    """
    if partition_by:
        write_folders(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    # Read with the written schema: an empty result split by partition columns leaves no data
    # file to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])



def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` if nothing is there yet.

    Only a missing path counts as empty; any other failure to read is raised.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise

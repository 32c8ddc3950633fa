"""Writing and reading tables, and the shared folder jobs write into.

Intermediate and output tables go to the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a written table
survives the loss of any executor and cuts the lineage of a long job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint folder, so ``DataFrame.checkpoint``
    writes there.  A local-mode session without the setting gets a fresh
    folder of its own (driver and executors share the machine); a cluster
    session without it is refused, since a job must not fall back to a disk
    that only one machine sees.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/revlens/{name}-{uuid.uuid4().hex[:12]}"


def save_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` in any Spark format and save mode.

    The default refuses to touch an existing path; pass ``mode="overwrite"``
    or ``"append"`` to replace or extend a table on purpose.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table written by :func:`save_table`.

    Text formats lose types on the way out, so pass the ``schema`` of the
    written frame to read CSV or JSON back with the same column types.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored table.

    The returned frame reads the stored files, so later actions neither
    recompute nor depend on the plan that produced them.  An existing path is
    never replaced.
    """
    save_table(df, path, "parquet", "errorifexists", partition_by)
    return df.sparkSession.read.parquet(path)

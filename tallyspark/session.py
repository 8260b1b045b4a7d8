"""Session helpers: reading the input tables and writing job outputs.

Jobs write their durable outputs (cleaned ledgers, snapshots, quarantine
tables, model folders) under one shared root.  On a cluster that root is the
folder the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor.  When the setting is absent (a laptop, a test) the SQL
warehouse folder of the session is used instead, and it is registered as the
checkpoint folder so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path", "shared_root", "new_output_path", "write_table", "write_once", "cut_lineage", "path_exists"]

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one written table of this run."""
    return f"{shared_root(spark)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later steps start from the written files
    rather than recomputing the plan, and a lost executor only costs the
    tasks of the current stage.
    """
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    if partition_by:
        # One open file per task at a time instead of one per partition value.
        df_sorted = df.sortWithinPartitions(*partition_by)
        df_sorted.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)
    out = spark.read.parquet(target)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema])


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run has done so, and return what is there.

    The files appear under ``path`` in one rename after all are written, so a
    run that was stopped halfway leaves nothing there.  One writer at a time.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        attempt = new_output_path(spark, "attempts")
        df.write.parquet(attempt)
        jvm = spark.sparkContext._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(attempt), jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"can't move {attempt} to {path}")
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder (never a local one)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

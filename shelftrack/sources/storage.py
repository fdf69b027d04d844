"""Where jobs keep their state, and the few file-system checks they need.

Jobs write their tables under a work folder in the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local disk.
Listings and existence checks go through the Hadoop file system of the path,
so they work the same on HDFS, object stores and a local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``. When neither is
    set, a folder beside the session's warehouse tables is registered: the
    warehouse is on storage that all executors share, a temporary folder of
    one machine is not.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one invocation of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/shelftrack/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new work folder and return it as read from there.

    This computes it once and cuts its lineage; unlike a checkpoint, readers load only the columns they use.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when Spark's writer finished the folder (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of ``column=value`` folders directly under ``path``."""
    prefix = f"{column}="
    out = []
    for name in list_children(spark, path):
        if name.startswith(prefix):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)

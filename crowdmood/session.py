"""Session helpers: shared work folders and small-table checks."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or an already set
    ``SparkContext`` checkpoint folder).  Only a local session without either
    gets a fresh temporary folder; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.getCheckpointDir():
        # Spark adds a folder of its own for each session; job tables outlive sessions.
        root = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="crowdmood-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(path: str) -> str:
    """A short stable name for an input folder, so job tables of different
    inputs never mix while reruns over the same input land in the same place."""
    norm = os.path.normpath(str(path))
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for a job's own tables: ``<checkpoint root>/crowdmood/<input>/<parts>``."""
    return "/".join([checkpoint_root(spark), "crowdmood", dataset_key(data_dir), *parts])


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast for a dimension table only after checking its size.

    Beyond ``max_rows`` the frame is returned unchanged and the optimizer
    picks a shuffle join (or adaptive execution converts it at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class Scratch:
    """Tables that a job needs only while it runs.

    Used as a context manager: every frame given to ``keep`` is written once
    to a new shared folder, and the folders are deleted at the end, also after
    an error.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def __enter__(self) -> "Scratch":
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{checkpoint_root(self._spark)}/scratch-{uuid.uuid4().hex}"
        self._made.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_error) -> None:
        for path in self._made:
            hadoop_path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder (reliable, survives
    executor loss) so later stages and retries do not recompute its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

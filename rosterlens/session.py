"""Session and working-folder helpers.

Jobs that write intermediate or output tables put them under the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir`` (or the
folder set with ``SparkContext.setCheckpointDir``). Only a local session with
neither setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_local_session(app: str = "rosterlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder already set on the context, then ``spark.checkpoint.dir``.
    A local session with neither gets a fresh private folder; a cluster
    session with neither is an error, since a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="rosterlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder for one run's tables under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class RunTables:
    """Intermediate tables of one job, in a fresh folder on the shared storage.

    Reading a stored step back cuts the lineage: plans stay short however many
    steps there are, and a lost executor costs a re-read.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self._folder = spark, new_run_folder(spark, purpose)
        self._names: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this job and read it back."""
        self._names.add(name)
        df.write.parquet(f"{self._folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this job stored and no longer reads."""
        self._names.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

"""Session settings the jobs rely on, and the shared folder they write to.

Jobs cut long lineages and keep resumable output under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be shared storage that
survives the loss of an executor; it is read from the session and only set
here when it is unset on a local master (tests and laptops).
"""

from __future__ import annotations

import contextlib
import hashlib
import posixpath
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume, leaving the rest of the session alone."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a session setting while a stream starts; the stream keeps it, the session gets its own back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs; the web UI stays off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("revertex")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is the folder named by ``spark.checkpoint.dir``, or else the one the
    application passed to ``setCheckpointDir``.  On a local master with neither,
    a fresh temporary folder serves the session; on a cluster that is an error,
    because a machine-local folder would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revertex-ckpt-"))
    # Spark keeps each session's checkpoints in a subfolder of the folder it was given.
    return posixpath.dirname(sc.getCheckpointDir().rstrip("/"))


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for a job's output, stable for the same job and inputs."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/revertex/{job}/{tag}"


def new_dir(spark: SparkSession, job: str) -> str:
    """A folder of the shared folder that no earlier run has used."""
    return f"{checkpoint_root(spark)}/revertex/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, *by: str) -> DataFrame:
    """``df`` written as a new Parquet table at ``path``, partitioned by the columns ``by``, and read back.

    Each value of ``by`` gets few files: adaptive execution splits large ones and
    joins small ones.  An existing table is never overwritten.
    """
    dealt = df.hint("rebalance", *[F.col(c) for c in by]) if by else df
    dealt.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, and read back.

    Later jobs read only the columns they need, and a lost executor costs no
    recomputation.  Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = new_dir(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

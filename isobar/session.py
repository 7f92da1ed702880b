"""Session helpers: where jobs put intermediate files, and a local session for tools."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, never to a
    machine-local temporary folder. Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run's outputs."""
    return f"{shared_dir(spark)}/isobar/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything matches ``path``, a glob, checked through Hadoop's FileSystem (any scheme Spark reads)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))


def move_into_place(spark: SparkSession, path: str, target: str) -> None:
    """Rename the folder ``path`` to ``target``, whose parent is created if missing."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {path} to {target}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Point RDD checkpoints at ``spark.checkpoint.dir``, or at ``fallback`` when it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or fallback)


def local_session(app: str = "isobar", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, for command-line use and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )

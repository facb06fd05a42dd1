"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tagpulse",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the library is tuned for.

    ``checkpoint_dir`` is the shared folder for intermediate copies where
    ``spark.checkpoint.dir`` isn't set, neither here nor on the command line.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at
    run time; the session time zone is UTC so any rendered time is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir and not SparkConf().contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


_FALLBACK_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared durable storage; without it
    there, this raises an error.  Only a local session (as in tests) may leave
    it unset: it gets a private temporary folder, one for each Spark context.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if id(sc) not in _FALLBACK_ROOTS:
            _FALLBACK_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="tagpulse-")
        root = _FALLBACK_ROOTS[id(sc)]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str, run: str | None = None) -> str:
    """Folder for one job's tables and checkpoints, keyed by the job's inputs.

    With ``run``, a later call under the same name finds the same folder, so a
    job can resume from its checkpoints; without it each call gets a new one.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tagpulse/{job}/{digest}/{run or uuid.uuid4().hex}"


# Copies made by `materialize`, per thread: concurrent streaming queries run
# their batch handlers on separate threads and must not remove each other's.
_MADE_HERE = threading.local()


def _made() -> list[str]:
    if not hasattr(_MADE_HERE, "paths"):
        _MADE_HERE.paths = []
    return _MADE_HERE.paths


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, survives lost executors, and
    computes the input exactly once (``checkpoint()`` of an uncached input
    computes it twice).  Later readers get column pruning on the copy.  The
    copy's path is remembered so `release_materialized` can remove it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tagpulse/_materialized/{label}-{uuid.uuid4().hex}"
    _made().append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def release_materialized(spark: SparkSession) -> None:
    """Delete the copies `materialize` wrote in this thread; call once no
    DataFrame built on them will be read again (e.g. at the end of a batch)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = _made()
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(conf).delete(path, True)

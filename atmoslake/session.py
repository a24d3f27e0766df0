"""Spark session settings and the shared working folder.

Every job in this package runs on a plain ``SparkSession``.  ``build_session``
gives the settings the jobs are tuned for (adaptive execution, skew-join
splitting, UTC, Arrow), and ``work_dir`` names the shared folder where jobs
write intermediate tables and checkpoints.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; any of them can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "atmoslake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  In
    local mode, when nothing is set, a fresh folder is made and registered so
    that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs")
    folder = tempfile.mkdtemp(prefix="atmoslake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    What follows starts from the files: it reads only the columns it needs,
    and the loss of an executor costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system it lies on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hadoop_path, fs = _hadoop(spark, path)
    return bool(fs.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its folders."""
    hadoop_path, fs = _hadoop(spark, path)
    fs.create(hadoop_path, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    hadoop_path, fs = _hadoop(spark, path)
    fs.delete(hadoop_path, True)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    hadoop_path, fs = _hadoop(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    hadoop_path, fs = _hadoop(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make ``path`` appear with its whole text at once; False if it exists already.

    The text is written beside it and renamed, which HDFS and local disks do in one step.
    """
    jvm = spark.sparkContext._jvm
    draft = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    draft_path, fs = _hadoop(spark, draft)
    target, _ = _hadoop(spark, path)
    stream = fs.create(draft_path, False)
    stream.write(text.encode("utf-8"))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft_path), fs.makeQualified(target), options)
    except Exception:
        fs.delete(draft_path, False)
        if fs.exists(target):
            return False
        raise
    return True


def file_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files at ``path`` do: names, lengths and times of change."""
    hadoop_path, fs = _hadoop(spark, path)
    files = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(hadoop_path))
    return hashlib.sha256("\n".join([path, *files]).encode()).hexdigest()[:24]

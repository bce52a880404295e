"""Where the library keeps what it writes: exports, checkpoints, stream state.

All of it lives below the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. A local session without that setting gets a
fresh folder of its own; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Folders made for local sessions that name no shared folder, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and outputs (no trailing slash)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if context.master.startswith("local"):
        app = context.applicationId
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="tablecast-")
            if not context.getCheckpointDir():
                context.setCheckpointDir(_LOCAL_FOLDERS[app] + "/rdd-checkpoints")
        return _LOCAL_FOLDERS[app]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder below the shared folder, unique per call."""
    base = "/".join([shared_dir(spark), "tablecast", *parts])
    return f"{base}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark) + "/tablecast/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _megabytes(text: str | None, default: int) -> int:
    if not text:
        return default
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text[-1] == "b":
        text = text[:-1]
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def concurrent_fits(spark: SparkSession, megabytes_per_fit: int = 768) -> int:
    """How many model fits to run side by side: bounded by cores and by executor memory."""
    conf = spark.sparkContext.getConf()
    key = "spark.driver.memory" if spark.sparkContext.master.startswith("local") else "spark.executor.memory"
    memory = _megabytes(conf.get(key, None), 1024)
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, memory // megabytes_per_fit))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt evenly over ``partitions`` (default: ``spark.sql.shuffle.partitions``).

    For narrow rows that many passes of a linear fit will read from memory. Rows
    are dealt round-robin, so no key can crowd one partition.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark can read."""
    files, path = _file_system(spark, path)
    return bool(files.exists(path) and files.getFileStatus(path).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _file_system(spark, path)
    return bool(files.exists(path))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    files, path = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling code has written itself."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

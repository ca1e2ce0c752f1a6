"""Output folder utilities for any Hadoop-compatible file system. Existing data is never overwritten."""

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.session import is_local

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string (modification time and size) that changes whenever the file is replaced."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones that Spark skips. Empty if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total bytes under a folder, or zeros if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def unique_suffix() -> str:
    return uuid.uuid4().hex[:16]


def get_or_create_folder_id(spark: SparkSession, folder: str) -> str:
    """Return a unique ID that is stable for the folder's lifetime, stored as the name of its only subfolder."""
    folder_id = next(iter(children(spark, folder)), unique_suffix())
    make_folder(spark, f"{folder}/{folder_id}")
    return folder_id


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
    return context.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new path under the shared folder."""
    folder = out_dir or f"{get_shared_folder(spark)}/{job_name}-{unique_suffix()}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder to truncate its lineage and survive executor loss."""
    folder = get_shared_folder(rows.sparkSession)
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def create_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write a folder atomically, or do nothing if it already exists.

    This makes batch retries idempotent. ``write`` receives a hidden staging path that is renamed on
    completion, so the file system must support atomic renames, as it must for Spark's streaming checkpoints.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        return
    staging = f"{target.getParent().toString()}/_staging-{unique_suffix()}"
    write(staging)
    if not file_system.rename(_resolve_hadoop_path(spark, staging)[1], target):
        raise OSError(f"Could not rename {staging} to {path}.")


def write_once(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet atomically and idempotently; see ``create_once``."""
    create_once(rows.sparkSession, path, rows.write.parquet)


def write_once_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Call ``write_once`` and read back the folder, which may hold data from an earlier write."""
    write_once(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class FolderAllocator:
    """Allocates unique paths and cleans up older ones. Only deletes paths that it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def new_path(self, prefix: str) -> str:
        self._paths.append(prefix + unique_suffix())
        return self._paths[-1]

    def keep_last(self, count: int) -> None:
        while len(self._paths) > count:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, self._paths.pop(0)
            )
            file_system.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed Parquet batches under a path into one DataFrame, which is empty if there are none."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

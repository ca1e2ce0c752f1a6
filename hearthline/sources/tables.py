"""Batch and streaming readers for the input tables, using their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from hearthline.schemas import TABLES
from hearthline.sources.folders import (
    children,
    create_once,
    get_file_version,
    get_folder_stats,
    is_file,
    materialize,
    read_batches,
)

MAX_FILES_PER_BATCH = 10_000
_MIN_CORE_UTILIZATION = 0.7


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def spread_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small stored table whose rows are expensive to process.

    Text compresses well, so a few megabytes read as a single task can take seconds to process. If many cores would
    be idle, repartition by the first column (the ID). Larger tables are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < _MIN_CORE_UTILIZATION * num_cores:
        return df.repartition(num_cores, df.columns[0])
    return df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of markup or JSON, repartitioning it if needed; see ``spread_if_small``."""
    return spread_if_small(read_table(spark, data_dir, name))


def stream_folder(
    spark: SparkSession, path: str, schema: str, batches: int = 1, **options: bool
) -> DataFrame:
    """Stream a folder of Parquet files, splitting the existing files into about ``batches`` micro-batches."""
    files_per_batch = MAX_FILES_PER_BATCH
    if batches > 1 and get_folder_stats(spark, path)[0] < batches * MAX_FILES_PER_BATCH:
        backlog_files = (
            spark.read.schema(schema).options(**options).parquet(path).inputFiles()
        )
        files_per_batch = math.ceil(len(backlog_files) / batches) or files_per_batch
    # By default Spark would skip a file that arrives with a modification time more than a week old.
    limits = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**limits, **options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, work_dir: str, batches: int = 2
) -> DataFrame:
    """Stream a table from the beginning, splitting the existing rows into about ``batches`` micro-batches.

    A folder is streamed in place. A file cannot span micro-batches, so a single-file table is first split into
    several files in a staging folder under ``work_dir``. If the file has been replaced since a previous run,
    only the rows that are not yet staged are appended.
    """
    path = table_path(data_dir, name)
    staging_dir = f"{work_dir}/inbox/{name}"
    if not is_file(spark, path):
        return stream_folder(spark, path, TABLES[name], batches)

    def stage_new_rows(folder: str) -> None:
        df = read_table(spark, data_dir, name)
        if children(spark, staging_dir):
            df = materialize(
                df.exceptAll(read_batches(spark, staging_dir, TABLES[name]))
            )
        num_files = batches * max(1, df.rdd.getNumPartitions())
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            folder
        )

    create_once(
        spark, f"{staging_dir}/version-{get_file_version(spark, path)}", stage_new_rows
    )
    return stream_folder(
        spark, staging_dir, TABLES[name], batches, recursiveFileLookup=True
    )

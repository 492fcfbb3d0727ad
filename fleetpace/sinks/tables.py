"""Read and write helpers for Parquet tables."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpace.functions.clock import day_of
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.sources.schemas import DAY_PARTITIONS
from fleetpace.storage import partition_values

T = TypeVar("T")


def write_table(
    df: DataFrame, path: str, *, partition_by: str | None = None, patch: bool = False
) -> None:
    """Write ``df`` as a new table version, or as a ``patch`` replacing only its partitions.

    Partitioned tables are rebalanced first, so small partitions produce a single file and large
    ones are split across tasks.
    """
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    with VersionedFolder(df.sparkSession, path).adding(patch=patch) as version_path:
        output_df.write.parquet(version_path, partitionBy=partition_by)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a table. An empty partitioned table requires ``schema``."""
    versions = VersionedFolder(spark, path)
    if not versions.exist():
        raise FileNotFoundError(f"no complete version in {path}")
    current_paths = versions.current()
    if schema:
        return read_folders(spark, path, current_paths, schema)
    return spark.read.option("basePath", path).parquet(*current_paths).drop("version")


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back to avoid recomputing it downstream."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def read_folders(
    spark: SparkSession, root: str, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet ``paths``, using ``root`` as the base path for partition discovery."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def write_input(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write an input table to a new data directory, partitioning large tables by day.

    Weekly jobs then scan only the files for their week. The write does not shuffle, so each task
    should hold only a few days of data.
    """
    path = f"{data_dir}/{table_name}.parquet"
    if table_name not in DAY_PARTITIONS:
        df.write.parquet(path)
        return
    partition_col, timestamp_col = DAY_PARTITIONS[table_name]
    df.withColumn(partition_col, day_of(timestamp_col)).write.parquet(
        path, partitionBy=partition_col
    )
    if not partition_values(df.sparkSession, path, partition_col):
        # An empty partitioned write produces no file to infer the schema from.
        df.limit(0).write.parquet(path, mode="append")


def run_concurrent_writes(spark: SparkSession, *writes: Callable[[], T]) -> list[T]:
    """Run independent writes concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(writes), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]

"""File system and checkpoint utilities for the cluster's shared storage."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_COMPLETE_MARKER = "_SUCCESS"
_IMPLAUSIBLE_SIZE_BYTES = 1 << 64


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetpace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared directory."""
    return (
        output.rstrip("/")
        if output
        else f"{shared_folder(spark)}/fleetpace-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < _IMPLAUSIBLE_SIZE_BYTES:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the
    # estimate grows to millions of digits and stalls the planner, so rebuild the DataFrame from
    # its RDD to discard the statistics.
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the data files at or under ``path``.

    It changes when a file is added, deleted or rewritten. Only paths, sizes and modification
    times are hashed; file contents are not read.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(checksum))).first()[0]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with scheme and host, for use outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    fs, marker = _get_fs_and_path(spark, f"{path}/{_COMPLETE_MARKER}")
    return fs.exists(marker)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a directory as complete with the ``_SUCCESS`` marker that Spark's writers use."""
    fs, marker = _get_fs_and_path(spark, f"{path}/{_COMPLETE_MARKER}")
    fs.createNewFile(marker)


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file that must not already exist, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the partition values from the ``column=value`` subdirectories of ``path``."""
    parts = (name.partition("=") for name in list_folder(spark, path))
    return [value for name, _, value in parts if name == column]


def move_if_present(spark: SparkSession, path: str, target_dir: str) -> None:
    """Create ``target_dir`` if needed, and move ``path`` into it if ``path`` exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, f"{target_dir}/{source.getName()}")
    fs.mkdirs(target.getParent())
    if fs.exists(source) and not fs.rename(source, target):
        raise OSError(f"could not move {path} into {target_dir}")


class OwnedFolder:
    """A new directory created and owned by the job. Jobs may delete only directories they own."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file_system, self._path = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._path):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        if not self._file_system.delete(self._path, True):
            raise OSError(f"could not remove {self._path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

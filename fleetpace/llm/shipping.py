"""Distribute code, models and rows to Python workers that don't have this library installed."""

import io
import uuid
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import Broadcast
from pyspark.sql import SparkSession

from fleetpace.storage import shared_folder, write_file

BATCH_BYTES = 6 << 20

_ARCHIVE_PREFIX = "fleetpace-code-"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def distribute_code(spark: SparkSession) -> None:
    """Distribute the library's source to the executors via the shared folder, once per session.

    Also caps Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. Text batches
    reach Spark's 64 MB default, and every task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    if any(_ARCHIVE_PREFIX in name for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = f"{shared_folder(spark)}/{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(write_file(spark, archive_path, zip_buffer.getvalue()))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size and distribute the code needed to deserialize it."""
    distribute_code(spark)
    return spark.sparkContext.broadcast(model)

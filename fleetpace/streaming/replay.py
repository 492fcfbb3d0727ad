"""Replay stored tables through a streaming job in arrival order."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.sinks.tables import run_concurrent_writes
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.storage import move_if_present
from fleetpace.streaming.job import StreamJob

DEFAULT_BATCHES = 3

# The column that defines each table's arrival order. A session is available only once it ends.
ARRIVAL_COLUMNS = {
    "speed_events": "loaded_at",
    "driver_sessions": "end_ts",
    "event_feed": "line_id",
}


def replay(job: StreamJob, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Replay the job's input tables in batches of roughly equal size, and return its result.

    All batches are staged in one pass. Each is then moved into the job's input directory, and the
    job processes it and stops. Rerunning an interrupted replay never delivers a batch twice.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    input_dir = f"{job.folder}/replay/inbox"
    staging_tasks = (partial(_stage_batches, job, name, batches) for name in job.inputs)
    staging_dirs = run_concurrent_writes(job.spark, *staging_tasks)
    for batch_number in range(batches):
        for name, staging_dir in zip(job.inputs, staging_dirs):
            move_if_present(
                job.spark, f"{staging_dir}/batch={batch_number}", f"{input_dir}/{name}"
            )
        job.run(input_dir)
    return job.result()


def _stage_batches(job: StreamJob, name: str, batches: int) -> str:
    """Stage a table's batches unless already staged, and return the staging directory."""
    staging = VersionedFolder(job.spark, f"{job.folder}/replay/waiting/{name}")
    if not staging.current():
        df = job.tables.load(name)
        batch_number = _batch_number(df, ARRIVAL_COLUMNS[name], batches).alias("batch")
        with staging.adding() as path:
            df.select(*job.inputs[name].names, batch_number).write.parquet(
                path, partitionBy="batch"
            )
    return staging.current()[0]


def _batch_number(df: DataFrame, arrival_column: str, batches: int) -> Column:
    """Bucket rows into batches by quantile of ``arrival_column``. Nulls go in the first batch."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival_column, quantiles, 30 * batches).cast(
            "array<string>"
        )
    )
    data_type = df.schema[arrival_column].dataType
    conditions = (
        F.col(arrival_column) > F.lit(bound).cast(data_type)
        for bound in (upper_bounds.first()[0] or [])[:-1]
    )
    return sum(
        (F.when(exceeds_bound, 1).otherwise(0) for exceeds_bound in conditions),
        F.lit(0),
    )

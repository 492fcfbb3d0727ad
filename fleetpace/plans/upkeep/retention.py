"""Erase driver PII once the retention period has ended.

Each row has one retention timestamp that determines its age, and tables are partitioned by that
timestamp's date. Advancing the cutoff by a week therefore rewrites about a week of each table,
regardless of how much history it holds.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of, timestamp_ntz_lit
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.repeats import split_by_keys
from fleetpace.sinks.erasable import FILED_DAY, ErasableTable
from fleetpace.sinks.tables import run_concurrent_writes
from fleetpace.sources.feed import parse_feed
from fleetpace.sources.schemas import SCHEMAS
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder

DEFAULT_CUTOFF = datetime(2023, 12, 18)
PII_COLUMNS = ("driver_name", "key_id", "driver_id", "supervisor_id", "manager_name")

_EVENTS, _SESSIONS, _FEED = _TABLES = ("speed_events", "driver_sessions", "event_feed")
_OUTPUT_COLUMNS = (
    "event_id",
    "line_id",
    "plate",
    "event_ts",
    "speed",
    "site",
    *PII_COLUMNS,
)
_log = logging.getLogger(__name__)


class RetainedTables:
    """The episode, session and feed tables in ``folder`` that the retention policy applies to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tables = {
            name: ErasableTable(
                spark, f"{folder.rstrip('/')}/retained/{name}", SCHEMAS[name]
            )
            for name in _TABLES
        }

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table, with the same columns as its input."""
        return self._tables[name].read().drop(FILED_DAY)

    def fill(self, inputs: FleetTables) -> None:
        """Write a full copy of each input table that is not stored yet."""
        write_tasks = []
        for name, table in self._tables.items():
            if not table.exists():
                df = _with_retention_timestamp(name, inputs.load(name)).withColumn(
                    FILED_DAY, day_of("at")
                )
                write_tasks.append(partial(table.store, df))
        run_concurrent_writes(self._spark, *write_tasks)

    def erase_before(self, cutoff: datetime) -> None:
        """Erase PII older than ``cutoff``, skipping partitioned tables with nothing to erase.

        Episodes keep their ids and timestamps, so each table's result is the same whether or not
        an earlier run finished erasing the other tables.
        """
        erase_tasks = (
            partial(erase_fn, cutoff)
            for erase_fn in (self._erase_episodes, self._erase_sessions)
        )
        run_concurrent_writes(self._spark, *erase_tasks)
        self._erase_feed(cutoff)

    def purge_list(self) -> list[str]:
        """List the folders from earlier runs that must be deleted to complete the erasure."""
        return [
            folder for table in self._tables.values() for folder in table.superseded()
        ]

    def _erase_episodes(self, cutoff: datetime) -> None:
        redacted_columns = {
            name: F.when(_is_recent(cutoff), F.col(name)) for name in PII_COLUMNS
        }
        expired_with_pii = self._expired(_EVENTS, cutoff).dropna(
            how="all", subset=PII_COLUMNS
        )
        self._tables[_EVENTS].erase(
            expired_with_pii,
            lambda df: _with_retention_timestamp(_EVENTS, df).withColumns(
                redacted_columns
            ),
        )

    def _erase_sessions(self, cutoff: datetime) -> None:
        self._tables[_SESSIONS].erase(
            self._expired(_SESSIONS, cutoff),
            lambda df: _with_retention_timestamp(_SESSIONS, df).filter(
                _is_recent(cutoff)
            ),
        )

    def _erase_feed(self, cutoff: datetime) -> None:
        lines = self._tables[_FEED].read().select("line_id", "event_id", FILED_DAY)
        linked_lines = lines.dropna(subset="event_id")
        # Prefilter before the join: most episodes are expired, but few of those have a feed line.
        expired_event_ids = self._expired(_EVENTS, cutoff).select("event_id")
        _, candidate_ids = split_by_keys(
            expired_event_ids, linked_lines.select("event_id")
        )
        expired_event_lines = linked_lines.join(
            broadcast_if_small(candidate_ids.distinct()), "event_id", "left_semi"
        )
        lines_to_delete = checkpoint(
            union_by_name(
                expired_event_lines, self._expired(_FEED, cutoff).select(lines.columns)
            )
        )
        line_ids = broadcast_if_small(lines_to_delete.select("line_id"))
        self._tables[_FEED].erase(
            lines_to_delete, lambda df: df.join(line_ids, "line_id", "left_anti")
        )

    def _expired(self, name: str, cutoff: datetime) -> DataFrame:
        """Return the table's expired rows, pruning partitions after the cutoff date."""
        day = F.col(FILED_DAY)
        candidates = (
            self._tables[name]
            .read()
            .filter(day.isNull() | (day <= day_of(timestamp_ntz_lit(cutoff))))
        )
        return _with_retention_timestamp(name, candidates).filter(~_is_recent(cutoff))


def personal_data_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Erase driver PII older than ``cutoff`` from stored episodes, sessions and feed lines.

    The first run writes full copies of the three inputs. Every run erases from those copies and
    never modifies the inputs. An expired episode is kept with its driver, key, employee number
    and supervisor set to null; if it has no event time, its load time determines its age. A
    session is deleted unless it starts or ends at or after the cutoff. A feed line is deleted if
    its episode has expired or its own event time (falling back to its send time) is before the
    cutoff. Reports from the cutoff onward are unchanged. Returns the main columns of every
    remaining row, with its ``table_name``.

    The first run leaves no erased values on disk. Later runs, including retries after an
    interruption, produce the same rows but do not delete files from earlier runs. Their erasure
    is complete only once you delete the folders printed by the purge-list command, and the job
    logs a warning while any remain.
    """
    retained = RetainedTables(spark, output_folder(spark, output))
    retained.fill(FleetTables(spark, data_dir))
    retained.erase_before(cutoff)
    if folders_to_purge := retained.purge_list():
        _log.warning(
            "%d folders may still hold erased data; see purge-list",
            len(folders_to_purge),
        )
    df = union_by_name(
        *(retained.read(name).withColumn("table_name", F.lit(name)) for name in _TABLES)
    )
    return df.select("table_name", *_OUTPUT_COLUMNS, "start_ts", "end_ts")


def _with_retention_timestamp(name: str, df: DataFrame) -> DataFrame:
    """Add ``at``, the timestamp that determines a row's age. It can be null only for sessions."""
    if name == _EVENTS:
        return df.withColumn("at", F.coalesce("event_ts", "loaded_at"))
    if name == _SESSIONS:
        return df.withColumn("at", F.greatest("start_ts", "end_ts"))
    return parse_feed(df).select(
        *df.columns, F.coalesce("event_ts", "sent_at").alias("at")
    )


def _is_recent(cutoff: datetime) -> Column:
    return F.col("at").isNotNull() & (F.col("at") >= timestamp_ntz_lit(cutoff))

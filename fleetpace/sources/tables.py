"""Load input tables from a data directory and validate their schemas."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period
from fleetpace.operators.days import Days
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sources.schemas import (
    DAY_PARTITIONS,
    MERGED_EVENTS,
    SCHEMAS,
    SITE_CONTACTS,
    SchemaError,
    enforce_schema,
)
from fleetpace.storage import fingerprint_files


def event_table(spark: SparkSession, data_dir: str) -> RevisedTable:
    """Return the event table in ``data_dir`` that feed corrections are merged into."""
    key = ["event_day", "event_id"]
    return RevisedTable(
        spark, f"{data_dir}/event_table", MERGED_EVENTS, key, partition_by=key[0]
    )


def bind_contacts(raw_df: DataFrame) -> DataFrame:
    """Rename the contact sheet's seven columns by position, ignoring its headers.

    If ``contact_seq`` is missing, generate it by ordering each site's rows by their values.
    """
    target_cols = SITE_CONTACTS.names[1:]
    source_cols = [name for name in raw_df.columns if name != "contact_seq"]
    if len(source_cols) != len(target_cols):
        raise SchemaError(
            f"site_contacts: needs {len(target_cols)} columns besides contact_seq, has {len(source_cols)}"
        )
    target_iter = iter(target_cols)
    df = raw_df.toDF(
        *(
            name if name == "contact_seq" else next(target_iter)
            for name in raw_df.columns
        )
    )
    if "contact_seq" not in df.columns:
        site_window = Window.partitionBy("site").orderBy(*target_cols)
        df = df.withColumn("contact_seq", F.row_number().over(site_window).cast("long"))
    return enforce_schema(df, SITE_CONTACTS, "site_contacts")


class FleetTables:
    """Reader for the tables in a data directory, each stored as ``<name>.parquet``.

    If the directory has an :func:`event_table`, it is read instead of ``speed_events`` unless
    ``corrected`` is False. Each table's file list is pinned on first access, so reads are
    consistent throughout a job.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, corrected: bool = True
    ) -> None:
        self.spark = spark
        self._corrected = corrected
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    @property
    def events(self) -> DataFrame:
        """One row per speeding event sent by a tracker. Rows sharing an ID are duplicates."""
        return self.load("speed_events")

    @property
    def sessions(self) -> DataFrame:
        """One row per driver badge session in a vehicle."""
        return self.load("driver_sessions")

    @property
    def register(self) -> DataFrame:
        """Weekly snapshots of each vehicle's category, tracker and site."""
        return self.load("category_history")

    @property
    def contacts(self) -> DataFrame:
        """Report recipients for each site."""
        return self.load("site_contacts")

    @property
    def feed(self) -> DataFrame:
        """New and corrected events as raw text."""
        return self.load("event_feed")

    @property
    def deliveries(self) -> DataFrame:
        """One row per report delivery attempt."""
        return self.load("delivery_log")

    def load(self, name: str) -> DataFrame:
        """Load the named table. Raises ``SchemaError`` on a missing column or type mismatch."""
        if name == "site_contacts":
            return bind_contacts(self._open(name))
        return enforce_schema(self._open(name), SCHEMAS[name], name)

    def stamp(self, name: str) -> str:
        """Return a fingerprint of the named table's current files."""
        return fingerprint_files(self.spark, f"{self._folder}/{name}.parquet")

    def events_in(self, period: Period) -> DataFrame:
        """Return events in ``period``, pruning partitions if the table is partitioned by day."""
        events_df = self._days("speed_events", period.first_day, period.last_day)
        return events_df.filter(period.holds("event_ts"))

    def sessions_in(self, period: Period) -> DataFrame:
        """Return sessions overlapping ``period``, a filter Spark cannot infer from a range join."""
        sessions_df = self._days("driver_sessions", period.first_day, date.max)
        return sessions_df.filter(period.meets("start_ts", "end_ts"))

    def _days(self, name: str, first_day: date, last_day: date) -> DataFrame:
        df, (partition_col, _) = (
            self._open(name, Days.between(first_day, last_day)),
            DAY_PARTITIONS[name],
        )
        if partition_col in df.columns:
            df = df.filter(
                F.col(partition_col).cast("date").between(str(first_day), str(last_day))
            )
        return enforce_schema(df, SCHEMAS[name], name)

    def _open(self, name: str, days: Days | None = None) -> DataFrame:
        if name == "speed_events" and self._revision is not None:
            return event_table(self.spark, self._folder).read(
                self._revision + 1, only=days
            )
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self._folder}/{name}.parquet"
            )
        return self._opened[name]

    @cached_property
    def _revision(self) -> int | None:
        return (
            event_table(self.spark, self._folder).latest_revision()
            if self._corrected
            else None
        )

"""Emit one alert per violation as soon as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpace.functions.text import normalize_text
from fleetpace.operators.recipients import report_sites
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.schemas import SPEED_EVENTS, project_schema
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay

_INPUT_COLUMNS = ("event_id", "plate", "event_ts", "speed", "category", "site")
_ALERTS_SCHEMA = (
    "event_id bigint, plate string, event_ts timestamp_ntz, speed double, speed_limit int, "
    "site string, report_sites array<string>"
)
_NUM_BUCKETS = 256


class ViolationAlerts(StreamJob):
    """Appends each violation to ``alerts`` once, with the report sites to notify.

    Duplicates can arrive arbitrarily late, so there is no watermark and every alerted ID stays in
    state. Rows are first deduplicated within salt buckets to spread a hot key across many tasks.
    """

    inputs = {"speed_events": project_schema(SPEED_EVENTS, _INPUT_COLUMNS)}

    def writers(self, events_df: DataFrame) -> dict[str, DataStreamWriter]:
        routes_df = (
            report_sites(self.tables.contacts)
            .groupBy(normalize_text("report_site").alias("route"))
            .agg(F.sort_array(F.collect_list("report_site")).alias("report_sites"))
        )
        alerts_df = (
            self.limits.violations(events_df)
            .select("event_id", "plate", "event_ts", "speed", "speed_limit", "site")
            .withColumn("lane", F.pmod(F.spark_partition_id(), _NUM_BUCKETS))
            .dropDuplicates(["event_id", "lane"])
            .dropDuplicates(["event_id"])
            .join(routes_df, normalize_text("site") == F.col("route"), "left")
            .withColumn("report_sites", F.coalesce("report_sites", F.array()))
            .drop("route", "lane")
        )
        return {"alerts": self.appending(alerts_df, "alerts")}

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(f"{self.folder}/alerts")


def stream_violation_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit one alert per violation as it arrives, routed to its site."""
    return replay(ViolationAlerts(spark, data_dir, output, rules), batches)

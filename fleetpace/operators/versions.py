"""Deduplication of episodes to their latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return each episode's latest feed record by ``sent_at``, then ``line_id``.

    ``versions`` counts the records. Existing counts are summed, so results can merge in any order.
    """
    order_cols = ["sent_at", "line_id"]
    value_cols = [
        c for c in records.columns if c not in ("event_id", "versions", *order_cols)
    ]
    versions = F.sum("versions") if "versions" in records.columns else F.count("*")
    return (
        records.groupBy("event_id")
        .agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("latest"),
            versions.alias("versions"),
        )
        .select("event_id", "latest.*", "versions")
    )

"""Fill date gaps in daily data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import join_null_safe
from fleetpace.storage import checkpoint_with_metrics


def fill_missing_days(
    daily: DataFrame, by: str, date_col: str = "event_date"
) -> DataFrame:
    """Add a null-filled row for each day that a key lacks in the DataFrame's overall date range."""
    daily, bounds = checkpoint_with_metrics(
        daily, first=F.min(date_col), last=F.max(date_col)
    )
    days = F.sequence(
        F.lit(bounds["first"]).cast("date"), F.lit(bounds["last"]).cast("date")
    )
    date_spine = daily.select(by).distinct().withColumn(date_col, F.explode(days))
    return join_null_safe(date_spine, daily, [by, date_col], "left")

"""Speed limit lookup and violation detection for episodes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_text
from fleetpace.operators.membership import TextSet
from fleetpace.rules import DEFAULT_RULES, Rules

# Episode status labels: speed violation, or pending manual review.
VIOLATION = "EXCESSO"
TO_REVIEW = "AVALIAR"


def is_light_vehicle(category: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check for a light vehicle category, ignoring case. Returns null for a null category."""
    matches = (
        F.upper(category).contains(marker.upper()) for marker in rules.light_markers
    )
    return reduce(or_, matches, F.lit(False))


def violation_status(speed: Column, limit: Column) -> Column:
    """Return the status label for a speed and limit, or ``TO_REVIEW`` if either is null."""
    return F.when(speed >= limit, VIOLATION).otherwise(TO_REVIEW)


def lasts(min_duration_s: int) -> Column:
    """Check an episode's minimum duration. 0 disables the check, so null durations also pass."""
    duration = F.col("duration_s")
    return (
        duration.isNotNull() & (duration >= min_duration_s)
        if min_duration_s
        else F.lit(True)
    )


def filter_violation_candidates(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep episodes at or above the lowest limit. The predicate can be pushed down to the scan."""
    return events.filter(F.col("speed") >= rules.lowest_limit)


def get_heavy_categories(
    register: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct non-light categories listed in the register on any date."""
    heavy_vehicles = register.filter(~is_light_vehicle("category", rules))
    return heavy_vehicles.select(
        normalize_text("category").alias("category")
    ).distinct()


class SpeedLimits:
    """Speed limit lookup by vehicle category.

    Light categories are identified by name. Any other category is heavy if it appears in the
    register. Unknown categories have no limit, so their episodes are never violations.
    """

    def __init__(self, register: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        self._rules = rules
        self._heavy = TextSet(get_heavy_categories(register, rules))

    def with_class(self, df: DataFrame, output_col: str = "vehicle_class") -> DataFrame:
        """Add ``output_col`` with the vehicle class: ``light``, ``heavy`` or null."""
        return self._by_class(df, "category", output_col, "light", "heavy")

    def with_limit(
        self,
        df: DataFrame,
        category_col: str = "category",
        output_col: str = "speed_limit",
    ) -> DataFrame:
        """Add ``output_col`` with the speed limit for ``category_col``, or null if unknown."""
        rules = self._rules
        return self._by_class(
            df, category_col, output_col, rules.light_limit, rules.heavy_limit
        )

    def violations(self, events: DataFrame) -> DataFrame:
        """Return the episodes at or above their limit, which is added as ``speed_limit``."""
        candidates = self.with_limit(filter_violation_candidates(events, self._rules))
        return candidates.filter(F.col("speed") >= F.col("speed_limit"))

    def _by_class(
        self,
        df: DataFrame,
        category_col: str,
        output_col: str,
        light: int | str,
        heavy: int | str,
    ) -> DataFrame:
        flagged = self._heavy.flag(df, normalize_text(category_col), "_heavy")
        value = F.when(F.col("_heavy"), heavy).when(
            is_light_vehicle(category_col, self._rules), light
        )
        return flagged.withColumn(output_col, value).drop("_heavy")

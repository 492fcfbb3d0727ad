"""Business rules shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# Library calls never read the system clock, which keeps them reproducible. The CLI defaults to today.
DEFAULT_RUN_DATE = date(2024, 1, 15)


@dataclass(frozen=True)
class Rules:
    """Violation thresholds and report settings.

    Attributes:
        light_markers: Substrings that identify a light vehicle category.
        light_limit: Speed, in km/h, at or above which a light vehicle is in violation.
        heavy_limit: Equivalent threshold for every other category in the tracker register.
        fleet_min_duration_s: Minimum episode duration for the fleet report; 0 disables the filter.
        site_min_duration_s: Minimum episode duration for site reports; disabled by default.
        window_days: Number of full days before the run date that a report covers.
        ranking_size: Number of entries in a ranking.
        top_plausible_speed: Readings above this speed come from faulty trackers. Reports include
            them; statistical jobs exclude them.
    """

    light_markers: tuple[str, ...] = ("LEVE", "PICKUP MEDIA")
    light_limit: int = 121
    heavy_limit: int = 88
    fleet_min_duration_s: int = 30
    site_min_duration_s: int = 0
    window_days: int = 7
    ranking_size: int = 20
    top_plausible_speed: int = 200

    def __post_init__(self) -> None:
        if min(self.window_days, self.ranking_size) < 1:
            raise ValueError("window_days and ranking_size must be at least 1")
        if min(self.fleet_min_duration_s, self.site_min_duration_s) < 0:
            raise ValueError("a minimum duration cannot be negative")

    @property
    def lowest_limit(self) -> int:
        """The speed below which no episode can be a violation."""
        return min(self.light_limit, self.heavy_limit)


DEFAULT_RULES = Rules()

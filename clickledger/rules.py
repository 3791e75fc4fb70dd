"""Business rules for all reports, held in a single configuration object that callers can override."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple


class Period(NamedTuple):
    """A date range with inclusive start and end dates."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def shifted(self, days: int) -> "Period":
        return Period(self.first + timedelta(days), self.last + timedelta(days))

    def split(self, num_parts: int) -> list["Period"]:
        """Split into at most ``num_parts`` consecutive periods of roughly equal length."""
        days = self.days()
        boundaries = sorted({len(days) * i // num_parts for i in range(num_parts + 1)})
        return [
            Period(days[start], days[stop - 1]) for start, stop in pairwise(boundaries)
        ]


@dataclass(frozen=True)
class Rules:
    """Codes, thresholds and counting rules.

    The defaults reproduce the logic behind previously published metrics, including known bugs, so that
    restated dates stay comparable with stored ones. ``corrected=True`` fixes these bugs:

    * the daily publisher table stores merchandise value in its revenue columns;
    * a device's sale count is one too high whenever the other device class has a row;
    * overlapping segment rows cause a join fan-out that inflates business sellers' amounts;
    * a day with a null program or publisher gets one row per source instead of a single row;
    * the ranking job credits a publisher once per matching row in the business models table.

    Weekly reports are published if any source is fresh; ``strict_gate`` requires all sources to be fresh.
    """

    # Weekly restatement windows, as inclusive ranges of days before the run date.
    restated_ages: tuple[tuple[int, int], ...] = ((0, 40), (90, 100), (365, 375))
    # Lookback window and maximum allowed source lag for freshness checks.
    lookback_days: int = 10
    max_lag_days: int = 2

    # Codes used in the warehouse tables.
    affiliate_channel: int = 6
    valid_reason: int = 0
    mobile_devices: tuple[int, ...] = (2, 3)
    unattributed_publisher: int = -999
    segmented_sites: tuple[int, ...] = (0, 15, 100)
    business_designation: int = 2
    main_segment_groups: tuple[int, int] = (36, 41)
    business_segments: tuple[int, ...] = (
        1,
        2,
        3,
        7,
        8,
        9,
        13,
        14,
        15,
        19,
        20,
        21,
        25,
        26,
        27,
        31,
        32,
        33,
    )

    # Report content and target markets. ``None`` selects every market in the markets table.
    unknown_label: str = "Unknown"
    top_n: int = 125
    weekly_markets: tuple[str, ...] | None = None
    ranking_markets: tuple[str, ...] | None = ("ES", "FR")

    corrected: bool = False
    strict_gate: bool = False

    def table_name(self, name: str) -> str:
        """Return the table name, suffixed in corrected mode so corrected and legacy metrics never share a table."""
        return f"{name}_corrected" if self.corrected else name

    def restated_periods(self, as_of: date) -> list[Period]:
        """Return the restatement windows for the run date ``as_of``."""
        return [
            Period(as_of - timedelta(max_age), as_of - timedelta(min_age))
            for min_age, max_age in self.restated_ages
        ]

    def restated_dates(self, as_of: date) -> list[date]:
        return sorted(
            {day for period in self.restated_periods(as_of) for day in period.days()}
        )


LEGACY = Rules()
CORRECTED = Rules(corrected=True, strict_gate=True)

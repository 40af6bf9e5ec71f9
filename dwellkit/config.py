"""Parameters of the stay and place analysis.

Every threshold of the analysis lives in one frozen object so that a run is
fully described by its inputs plus a ``StayConfig``.  The defaults are the
values the analysis was designed with: one region, one month, ten-minute
slots on a grid of about 500 m, and the home / work / other rules below.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

# Home region and month the analysis was designed for.
DEFAULT_PROVINCE = "011"
DEFAULT_CITY = "V0110000"
DEFAULT_MONTHS = ("202311",)

# Grid origin (centre of cell 0, 0) and cell sizes in degrees; both steps are
# about 500 m at latitude 40 N.
GRID_LON0 = 114.5
GRID_DLON = 0.005874204851473869
GRID_LAT0 = 39.0
GRID_DLAT = 0.004496605206422906

_MONTH = re.compile(r"^\d{6}$")


@dataclass(frozen=True)
class StayConfig:
    """All parameters of one analysis run.

    ``province`` and ``city`` are compared exactly with the input codes;
    ``months`` are ``yyyyMM`` strings matched against the first six
    characters of the observation ``date`` column.  Listing several months
    pools them into one run (one 20-day threshold); use one config per month
    for monthly results.
    """

    province: str = DEFAULT_PROVINCE
    city: str = DEFAULT_CITY
    months: tuple[str, ...] = DEFAULT_MONTHS
    slot_minutes: int = 10
    lon0: float = GRID_LON0
    dlon: float = GRID_DLON
    lat0: float = GRID_LAT0
    dlat: float = GRID_DLAT
    min_stay_seconds: int = 1800
    day_start_seconds: int = 8 * 3600
    day_end_seconds: int = 20 * 3600
    day_windows: int = 2
    min_days: int = 20
    min_cells: int = 2
    max_homes: int = 5
    home_seconds_per_day: float = 5 * 3600
    max_works: int = 5
    work_seconds_per_weekday: float = 2 * 3600
    max_other_rank: int = 10

    def __post_init__(self) -> None:
        months = tuple(self.months)
        object.__setattr__(self, "months", months)
        if not months:
            raise ValueError("at least one month is required")
        for m in months:
            if not isinstance(m, str) or not _MONTH.match(m):
                raise ValueError(f"month must be a yyyyMM string, got {m!r}")
        if not self.province or not self.city:
            raise ValueError("province and city are required")
        if self.slot_minutes <= 0 or 60 % self.slot_minutes:
            raise ValueError("slot_minutes must divide an hour")
        if self.dlon <= 0 or self.dlat <= 0:
            raise ValueError("grid steps must be positive")
        if not 0 <= self.day_start_seconds < self.day_end_seconds <= 86400:
            raise ValueError("daytime must lie within one day")
        if self.day_windows < 1:
            raise ValueError("day_windows must be at least 1")
        for name in ("min_stay_seconds", "min_days", "min_cells", "max_homes",
                     "max_works", "max_other_rank"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    def for_months(self, *months: str) -> "StayConfig":
        """The same parameters for other months."""
        return replace(self, months=tuple(months))

    @property
    def period(self) -> str:
        """Label of the run's period: the month, or months joined by '+'."""
        return "+".join(self.months)

"""dwellkit: stay detection and place labelling on Spark DataFrames.

From timestamped per-user sightings of known places, dwellkit snaps
positions to a ten-minute by 500 m grid, detects stays, labels each user's
home, work and other places from day and night dwell time, and produces
commuting flows, hourly stay schedules and place-to-place trip schedules.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; ``StayAnalysis`` wires them into the full analysis.
"""

from dwellkit.config import StayConfig
from dwellkit.plans.analysis import StayAnalysis

__all__ = ["StayAnalysis", "StayConfig"]

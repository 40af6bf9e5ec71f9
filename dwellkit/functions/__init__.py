"""Column expressions shared by the operators (all built-in, JVM-side)."""

from dwellkit.functions.clock import (
    WALL_CLOCK_PATTERN,
    daytime_seconds,
    floor_to_slot,
    hour_text,
    parse_wall_clock,
    seconds_between,
    seconds_of_day,
)
from dwellkit.functions.grid import cell_index, lat_cell, lon_cell, valid_lat, valid_lon

__all__ = [
    "WALL_CLOCK_PATTERN",
    "cell_index",
    "daytime_seconds",
    "floor_to_slot",
    "hour_text",
    "lat_cell",
    "lon_cell",
    "parse_wall_clock",
    "seconds_between",
    "seconds_of_day",
    "valid_lat",
    "valid_lon",
]

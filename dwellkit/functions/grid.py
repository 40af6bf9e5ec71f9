"""Grid cell column expressions.

A cell index is ``trunc((x - origin) / step + 0.5)``: the origin is the
centre of cell 0, and the truncation toward zero makes cell 0 twice as wide
as the others.  Dividing by the step (rather than multiplying by its inverse)
keeps the result identical to the plain formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_coordinate(x: Column, low: float, high: float) -> Column:
    """True for a non-null, finite value in ``[low, high]``; False otherwise."""
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= low) & (x <= high), F.lit(False))


def valid_lon(x: Column) -> Column:
    return valid_coordinate(x, -180.0, 180.0)


def valid_lat(x: Column) -> Column:
    return valid_coordinate(x, -90.0, 90.0)


def cell_index(x: Column, origin: float, step: float) -> Column:
    """Cell index of a coordinate already known to be valid (NULL stays NULL)."""
    return ((x - F.lit(origin)) / F.lit(step) + F.lit(0.5)).cast("int")


def lon_cell(lon: Column, origin: float, step: float) -> Column:
    """``loncol`` of a longitude; NULL for a missing, NaN, infinite or out-of-range value."""
    return F.when(valid_lon(lon), cell_index(lon, origin, step))


def lat_cell(lat: Column, origin: float, step: float) -> Column:
    """``latcol`` of a latitude; NULL for a missing, NaN, infinite or out-of-range value."""
    return F.when(valid_lat(lat), cell_index(lat, origin, step))

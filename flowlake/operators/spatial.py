"""Spatial proximity joins implemented as equi-joins on a grid index.

The grid uses 3D Cartesian cells rather than degrees, so the poles and the antimeridian need no
special handling. A cell ID packs the three axis indices into a single bigint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import ColumnOrName
from flowlake.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    haversine_km,
    is_valid_coordinate,
)

_BITS_PER_AXIS = 21
_PADDING_CELLS = 2
# Each tile level is 2**4 times as wide as the previous level.
_BITS_PER_LEVEL = 4

Point = tuple[ColumnOrName, ColumnOrName]


def grid_cell_id(position: Sequence[Column], cell_size_km: float) -> Column:
    """Return the ID of the cell with edge `cell_size_km` containing a `cartesian_km` position."""
    if 2 * EARTH_RADIUS_KM / cell_size_km + 2 * _PADDING_CELLS >= 1 << _BITS_PER_AXIS:
        raise ValueError(f"cells of {cell_size_km} km are too small to be numbered")
    offset = EARTH_RADIUS_KM / cell_size_km + _PADDING_CELLS
    return _pack_cell_id(*(F.floor(axis / cell_size_km + offset) for axis in position))


def explode_neighbour_cells(position: Sequence[Column], radius_km: float) -> Column:
    """Explode a position into the eight cells, each `2 * radius_km` wide, covering its radius."""
    corner = grid_cell_id([axis - radius_km for axis in position], 2 * radius_km)
    return F.explode(
        F.array(
            *(corner + _pack_cell_id(*offset) for offset in product((0, 1), repeat=3))
        )
    )


def tile_masks(start_bits: int) -> Iterator[int]:
    """Yield cell ID bitmasks for coarser tiles, from `2**start_bits` cells wide to the globe."""
    for bits in range(start_bits, _BITS_PER_AXIS, _BITS_PER_LEVEL):
        high_bits = (1 << _BITS_PER_AXIS) - (1 << bits)
        yield _pack_cell_id(high_bits, high_bits, high_bits)
    yield 0


def join_within_radius(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    radius_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the `on` keys and are at most `radius_km` apart; add `distance_km`.

    A point is a (latitude, longitude) column pair. Rows with invalid coordinates are dropped.
    """
    left_cells = left.filter(is_valid_coordinate(*left_point)).withColumn(
        "_cell", explode_neighbour_cells(cartesian_km(*left_point), radius_km)
    )
    right_cells = right.filter(is_valid_coordinate(*right_point)).withColumn(
        "_cell", grid_cell_id(cartesian_km(*right_point), 2 * radius_km)
    )
    return (
        left_cells.join(right_cells, [*on, "_cell"])
        .withColumn("distance_km", haversine_km(*left_point, *right_point))
        .filter(F.col("distance_km") <= radius_km)
        .drop("_cell")
    )


def _pack_cell_id(x, y, z):
    return (x * (1 << _BITS_PER_AXIS) + y) * (1 << _BITS_PER_AXIS) + z

"""A global spatial grid that turns radius searches into equi-joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
    xxhash64,
)

from cablake.functions.geo import Point, arc_radians

# Pad the search radius so that floating-point error does not exclude points on the boundary.
SAFETY_FACTOR = 1.0001


@dataclass(frozen=True)
class GlobeGrid:
    """A grid with cells about ``cell_metres`` wide at every latitude.

    Latitude bands have fewer cells towards the poles and wrap at the antimeridian, so a search
    circle intersects only a few cells at any location.
    """

    cell_metres: float

    def cell(self, point: Point) -> Column:
        """Return the ID of the cell containing the point."""
        lon, lat = map(radians, point)
        band = self._band(lat)
        num_cells = self._cells_in(band)
        return _cell_id(band, _lon_index(lon, num_cells), num_cells)

    def with_cells_within(
        self, df: DataFrame, point: Point, radius_metres: float, output_col: str
    ) -> DataFrame:
        """Explode each row into one per cell that may lie within ``radius_metres`` of its point."""
        lon, lat = map(radians, point)
        angular_radius = arc_radians(radius_metres * SAFETY_FACTOR)
        is_near_pole = F.abs(lat) >= math.pi / 2 - 2 * angular_radius
        lon_radius = when(is_near_pole, math.pi).otherwise(
            asin(math.sin(angular_radius) / cos(lat))
        )

        band, num_cells = col("_band"), col("_cells")
        bands = sequence(
            self._band(lat - angular_radius), self._band(lat + angular_radius)
        )
        west = _lon_index(lon - lon_radius, num_cells)
        east = _lon_index(lon + lon_radius, num_cells)
        lon_indices = sequence(west, least(east, west + num_cells - 1))
        return (
            df.withColumn("_band", explode(bands))
            .withColumn("_cells", self._cells_in(band))
            .withColumn("_step", explode(lon_indices))
            .withColumn(output_col, _cell_id(band, col("_step"), num_cells))
            .drop("_band", "_cells", "_step")
        )

    def _band(self, lat: Column) -> Column:
        return floor(lat / arc_radians(self.cell_metres))

    def _cells_in(self, band: Column) -> Column:
        height = arc_radians(self.cell_metres)
        return greatest(floor(cos((band + 0.5) * height) * (math.tau / height)), lit(1))


def _lon_index(lon: Column, num_cells: Column) -> Column:
    return floor(lon / math.tau * num_cells)


def _cell_id(band: Column, lon_index: Column, num_cells: Column) -> Column:
    return xxhash64(band, pmod(lon_index, num_cells))

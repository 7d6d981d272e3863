"""Spatial joins: point-in-polygon and nearest-site lookups.

Both index the geometries by grid cell and join each point to the single index row for its cell.
Points are never exploded or aggregated, so duplicate coordinates need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from cablake.functions.geo import (
    Point,
    great_circle_km,
    has_valid_coordinates,
    unit_vector,
)
from cablake.functions.values import is_finite
from cablake.operators.filters import filter_without_pushdown
from cablake.operators.grid import GlobeGrid
from cablake.operators.joins import Lookup

# Cell sizes in degrees, finest first. Powers of two keep floating-point division exact.
POLYGON_CELL_SIZES = (2.0**-8, 2.0**-4, 2.0**0, 2.0**4)
# A polygon is indexed in the finest grid in which it is at most this many cells across.
MAX_CELLS_ACROSS = 128


class PolygonIndex:
    """Grid-based spatial index of polygons, built once and reusable across point columns.

    ``ring`` is an array of (lon, lat) structs, closed implicitly and filled by the even-odd rule.
    Rings with fewer than three vertices or a non-finite coordinate match no points.
    """

    def __init__(self, polygons: DataFrame, id_column: str, ring: str = "ring"):
        self._id_type = polygons.schema[id_column].dataType
        self._cells = Lookup(_polygons_by_cell(polygons, id_column, ring))
        self._sizes = [
            size for (size,) in self._cells.rows.select("_size").distinct().collect()
        ]

    def locate(self, points: DataFrame, point: Point, output_column: str) -> DataFrame:
        """Add ``output_column`` with the lowest id of any polygon containing the point, or null."""
        lon, lat = map(col, point)

        def crosses_eastward_ray(edge: Column) -> Column:
            straddles = (edge.y1 > lat) != (edge.y2 > lat)
            return straddles & (lon < edge.x1 + (lat - edge.y1) * edge.slope)

        def id_if_inside(polygon: Column) -> Column:
            crossings = F.size(F.filter(polygon.edges, crosses_eastward_ray))
            return when(crossings % 2 == 1, polygon.id)

        min_polygon_id = array_min(transform("_polygons", id_if_inside))
        located_df = points.withColumn(output_column, lit(None).cast(self._id_type))
        for size in self._sizes:
            cell_key = {
                "_size": lit(size),
                "_x": floor(lon / size),
                "_y": floor(lat / size),
            }
            located_df = (
                self._cells.join_to(
                    located_df.withColumns(cell_key), list(cell_key), "left"
                )
                .withColumn(output_column, least(output_column, min_polygon_id))
                .drop("_polygons", *cell_key)
            )
        return located_df


def _polygons_by_cell(
    polygons: DataFrame, id_column: str, ring_column: str
) -> DataFrame:
    """Collect each cell's candidate polygons, keeping the edges a ray from the cell may cross."""
    ring = col(ring_column)
    cell_size = col("_size")

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get(ring, (index + 1) % F.size(ring))
        return struct(
            vertex.lon.alias("x1"),
            vertex.lat.alias("y1"),
            next_vertex.lon.alias("x2"),
            next_vertex.lat.alias("y2"),
            try_divide(
                next_vertex.lon - vertex.lon, next_vertex.lat - vertex.lat
            ).alias("slope"),
        )

    def explode_cell_range(coords: Column) -> Column:
        bounds = (array_min(coords), array_max(coords))
        clamped = (least(greatest(bound, lit(-180.0)), lit(180.0)) for bound in bounds)
        return explode(sequence(*(floor(bound / cell_size) for bound in clamped)))

    def overlaps_grid_row(edge: Column) -> Column:
        south = col("_y") * cell_size
        north = (col("_y") + 1) * cell_size
        return (greatest(edge.y1, edge.y2) >= south) & (
            least(edge.y1, edge.y2) <= north
        )

    def not_west_of_cell(edge: Column) -> Column:
        return greatest(edge.x1, edge.x2) >= col("_x") * cell_size

    extent = greatest(
        *(array_max(ring[a]) - array_min(ring[a]) for a in ("lon", "lat"))
    )
    *finer_sizes, coarsest_size = POLYGON_CELL_SIZES
    candidate_sizes = [
        when(extent <= size * MAX_CELLS_ACROSS, size) for size in finer_sizes
    ]
    return (
        polygons.filter(F.size(ring) >= 3)
        .filter(
            forall(ring, lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat))
        )
        .withColumn("_size", coalesce(*candidate_sizes, lit(coarsest_size)))
        .withColumn("edges", transform(ring, build_edge))
        .select(
            col(id_column).alias("id"),
            "_size",
            "edges",
            explode_cell_range(ring["lat"]).alias("_y"),
        )
        .withColumn("edges", F.filter("edges", overlaps_grid_row))
        .withColumn("_x", explode_cell_range(concat("edges.x1", "edges.x2")))
        .withColumn("edges", F.filter("edges", not_west_of_cell))
        .groupBy("_size", "_x", "_y")
        .agg(collect_list(struct("id", "edges")).alias("_polygons"))
    )


def with_nearest_site(
    points: DataFrame,
    point: Point,
    sites: DataFrame,
    id_column: str,
    max_metres: float,
    site: Point = ("lon", "lat"),
) -> DataFrame:
    """Join each point to its nearest site, adding ``id_column`` and the distance as ``metres``.

    Points with no site within ``max_metres`` are dropped. Ties are broken by the lowest id. Sites
    with invalid coordinates are ignored.
    """
    grid = GlobeGrid(cell_metres=max_metres / 4)
    site_cols = ("_lon", "_lat")
    axes = ("_x", "_y", "_z")

    def with_unit_vector(df: DataFrame, coords: Point) -> DataFrame:
        return df.withColumns(dict(zip(axes, unit_vector(coords), strict=True)))

    site_index = Lookup(
        sites.filter(has_valid_coordinates(site))
        .groupBy(*site)
        .agg(F.min(id_column))
        .toDF(*site_cols, id_column)
        .transform(with_unit_vector, site_cols)
        .transform(grid.with_cells_within, site_cols, max_metres, "_cell")
        .groupBy("_cell")
        .agg(collect_list(struct(id_column, *site_cols, *axes)).alias("_sites"))
    )

    def chord_sort_key(candidate: Column) -> Column:
        dx2, dy2, dz2 = (F.pow(candidate[axis] - col(axis), 2) for axis in axes)
        site_fields = (candidate[name].alias(name) for name in (id_column, *site_cols))
        return struct((dx2 + dy2 + dz2).alias("_chord"), *site_fields)

    nearest_df = (
        site_index.join_to(points.withColumn("_cell", grid.cell(point)), ["_cell"])
        .transform(with_unit_vector, point)
        .select("*", inline(array(array_min(transform("_sites", chord_sort_key)))))
        .withColumn("metres", great_circle_km(point, site_cols) * 1000)
        .select(*points.columns, id_column, "metres")
    )
    return filter_without_pushdown(nearest_df, col("metres") <= max_metres)

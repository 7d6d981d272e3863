"""Find demand areas by k-means clustering of pickup coordinates, in degrees."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    struct,
)

from cablake.functions.geo import grid_cell
from cablake.plans.places import SPOTS
from cablake.plans.staging import filter_plausible
from cablake.schemas import START_COLS
from cablake.sources.scratch import materialize
from cablake.sources.tables import create_local_df

AREA_SCHEMA = (
    "cluster_id int, centre_lon double, centre_lat double, "
    "trips bigint, squared_distance_sum double"
)

Centre = tuple[float, float]


def demand_areas(
    staged: DataFrame, count: int = 20, tolerance: float = 0.002, seed: int = 1
) -> DataFrame:
    """Cluster plausible pickups into ``count`` areas, or one per distinct point if there are fewer.

    MLlib runs the many early iterations on a summary with one weighted point per grid cell. Passes
    over all points then refine the centres until another update would reduce the total squared
    distance by a fraction of at most ``tolerance``. This usually takes one or two passes.
    """
    points = materialize(filter_plausible(staged).select(*START_COLS))
    centres, clusters = _fit_initial_centres(points, count, seed), []
    while centres:
        clusters = _compute_cluster_stats(points, centres)
        total_cost = sum(cluster.cost for cluster in clusters)
        cost_reduction = sum(c.trips * (c.east**2 + c.north**2) for c in clusters)
        # Reseed missing or empty clusters with the points farthest from their centres.
        outliers = sorted(
            (c.farthest for c in clusters if c.farthest.cost > 0), reverse=True
        )
        new_centres = [
            (outlier.start_lon, outlier.start_lat)
            for outlier in outliers[: count - len(clusters)]
        ]
        if not new_centres and cost_reduction <= tolerance * total_cost:
            break
        updated_centres = [
            (centres[c.centre][0] + c.east, centres[c.centre][1] + c.north)
            for c in clusters
        ]
        centres = sorted({*updated_centres, *new_centres})
    rows = [
        (cluster_id, *centres[c.centre], c.trips, c.cost)
        for cluster_id, c in enumerate(clusters, 1)
    ]
    return create_local_df(staged.sparkSession, rows, AREA_SCHEMA)


def _fit_initial_centres(points: DataFrame, count: int, seed: int) -> list[Centre]:
    mean_point = array_to_vector(array(*map(avg, START_COLS))).alias("features")
    cells = materialize(
        points.groupBy(grid_cell(START_COLS, SPOTS)).agg(
            mean_point, F.count("*").alias("trips")
        )
    )
    sample = cells.take(count + 1)
    if len(sample) <= count or count == 1:
        vectors = [cell.features for cell in sample[:count]]
    else:
        vectors = (
            KMeans(k=count, weightCol="trips", seed=seed).fit(cells).clusterCenters()
        )
    return sorted({(float(lon), float(lat)) for lon, lat in vectors})


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Centre]) -> list[Row]:
    """Return the size, cost, mean offset and farthest point of each non-empty cluster."""
    lon, lat = map(col, START_COLS)
    centre_lons, centre_lats = (lit(list(axis)) for axis in zip(*centres))
    squared_distances = array(
        [F.pow(lon - x, 2) + F.pow(lat - y, 2) for x, y in centres]
    )
    clusters = (
        points.withColumn("costs", squared_distances)
        .withColumn("cost", array_min("costs"))
        .withColumn("centre", (array_position("costs", col("cost")) - 1).cast("int"))
        .groupBy("centre")
        .agg(
            F.count("*").alias("trips"),
            F.sum("cost").alias("cost"),
            avg(lon - get(centre_lons, "centre")).alias("east"),
            avg(lat - get(centre_lats, "centre")).alias("north"),
            F.max(struct("cost", *START_COLS)).alias("farthest"),
        )
    )
    return sorted(clusters.collect())

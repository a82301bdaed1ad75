"""Exact k-nearest-neighbour search by great-circle distance, without comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    cos,
    explode,
    floor,
    log2,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle
from skyledger.operators.windows import top_n_per_group
from skyledger.scratch import materialize

_POINT_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_BAND_DEGREES = 3
# Allows for distances being rounded to metres, so that all ties fall inside the search bounding box.
_TOLERANCE_KM = 0.01


def nearest_neighbours(
    points: DataFrame, group_col: str, id_col: str, k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its group, with no distance limit.

    ``points`` has ``group_col``, ``id_col``, ``latitude`` and ``longitude``. The result has ``group_col``,
    ``id_col``, ``rank``, ``neighbour`` and ``distance_km``; ties are broken by ascending id.

    Any ``k`` other points give an upper bound on the distance to the ``k``-th nearest. Each point then
    searches a 3D grid whose cell size is close to its bound: small in dense regions, large in sparse
    ones. Using Cartesian coordinates avoids special cases at the poles and the antimeridian.
    """
    points_xyz = materialize(
        _with_search_radius(points, group_col, id_col, k).withColumns(
            _cartesian_coordinates()
        )
    )

    search_cells = points_xyz
    for axis in _AXES:
        cell_bounds = [_grid_cell(col(axis) + sign * col("radius")) for sign in (-1, 1)]
        search_cells = search_cells.withColumn(axis, explode(sequence(*cell_bounds)))

    # Among points with identical coordinates, only the first k + 1 by id can be in any point's k nearest.
    eligible = top_n_per_group(
        points_xyz, [group_col, *_POINT_COLUMNS], [id_col], k + 1, "place"
    )
    cell_sizes = points_xyz.select(group_col, "cell_km").distinct()
    candidates = (
        eligible.drop("cell_km")
        .join(cell_sizes, group_col)
        .select(
            group_col,
            "cell_km",
            *(_grid_cell(col(axis)).alias(axis) for axis in _AXES),
            col(id_col).alias("neighbour"),
            struct(*_POINT_COLUMNS).alias("other"),
        )
    )

    pairs = search_cells.join(candidates, [group_col, "cell_km", *_AXES]).filter(
        col(id_col) != col("neighbour")
    )
    distances = pairs.select(
        group_col, id_col, "neighbour", _distance_to("other").alias("distance_km")
    )
    ranked = top_n_per_group(
        distances, [group_col, id_col], ["distance_km", "neighbour"], k, "rank"
    )
    return ranked.select(group_col, id_col, "rank", "neighbour", "distance_km")


def _with_search_radius(
    points: DataFrame, group_col: str, id_col: str, k: int
) -> DataFrame:
    """Add a ``radius`` bounding each point's ``k`` nearest neighbours, using adjacent points in its latitude band."""
    window = Window.partitionBy(group_col).orderBy(
        floor(col("latitude") / _BAND_DEGREES), "longitude", id_col
    )
    nearby = points.withColumn(
        "beside",
        collect_list(struct(*_POINT_COLUMNS)).over(window.rowsBetween(-2 * k, 2 * k)),
    )
    by_point = nearby.withColumn("other", explode("beside")).groupBy(
        group_col, id_col, *_POINT_COLUMNS
    )
    # The list includes the point itself at distance 0, so take k + 1 entries to get k neighbours.
    nearest = F.slice(sort_array(collect_list(_distance_to("other"))), 1, k + 1)
    with_radius = by_point.agg(
        (array_max(nearest).cast("double") + _TOLERANCE_KM).alias("radius")
    )
    return with_radius.withColumn("cell_km", F.pow(2, ceil(log2("radius"))))


def _distance_to(point_col: str) -> Column:
    return great_circle(
        _POINT_COLUMNS, (f"{point_col}.latitude", f"{point_col}.longitude")
    )


def _cartesian_coordinates() -> dict[str, Column]:
    latitude, longitude = map(radians, _POINT_COLUMNS)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def _grid_cell(coordinate: Column) -> Column:
    return floor(coordinate / col("cell_km"))

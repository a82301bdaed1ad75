"""Great-circle distance and the long-haul predicate, for both the DataFrame API and SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.functions.conditions import first_matching_condition

EARTH_RADIUS_KM = 6371
LONG_HAUL_DISTANCE = 1000
UNITS_PER_KM = {"km": 1.0, "miles": 0.621371}

Point = tuple[str, str]


def _arc_length_sql(start: Point, end: Point, unit: str = "km") -> str:
    start_lat, start_lon, end_lat, end_lon = (
        f"double({name})" for name in (*start, *end)
    )

    def haversine(start_angle: str, end_angle: str) -> str:
        return f"pow(sin(radians({end_angle} - {start_angle}) / 2), 2)"

    cos_lat_product = f"cos(radians({start_lat})) * cos(radians({end_lat}))"
    central_haversine = f"{haversine(start_lat, end_lat)} + {cos_lat_product} * {haversine(start_lon, end_lon)}"
    # Floating-point error can push the haversine just outside 0..1, where sqrt or asin is NaN.
    half_angle = f"nanvl(asin(sqrt(abs({central_haversine}))), pi() / 2)"
    return f"{2 * EARTH_RADIUS_KM * UNITS_PER_KM[unit]}D * {half_angle}"


def arc_length(start: Point, end: Point, unit: str = "km") -> Column:
    """Return the great-circle distance as a double, or null if any coordinate is null.

    Each point names its latitude and longitude columns, in degrees. ``unit`` is km or miles.
    """
    return expr(_arc_length_sql(start, end, unit))


def great_circle(start: Point, end: Point, unit: str = "km") -> Column:
    """Return ``arc_length`` rounded half up to three decimals, for storage and reporting."""
    return arc_length(start, end, unit).cast("decimal(8,3)")


def is_long_haul(distance: Column, threshold: int = LONG_HAUL_DISTANCE) -> Column:
    """Return whether a distance exceeds the threshold, regardless of unit; null for a null distance."""
    return distance > threshold


def unit_of(ratio: Column, tolerance: float = 0.05) -> Column:
    """Infer ``km``, ``miles`` or ``unknown`` from the ratio of reported distance to actual distance in km."""
    unit_conditions = {
        unit: F.abs(ratio - factor) <= tolerance * factor
        for unit, factor in UNITS_PER_KM.items()
    }
    return first_matching_condition(unit_conditions).otherwise("unknown")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``great_circle_km(lat_a, lon_a, lat_b, lon_b)`` and ``is_long_haul(distance)``.

    Both are session-scoped SQL functions, which Spark inlines into the calling query.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION "
        "great_circle_km(lat_a DOUBLE, lon_a DOUBLE, lat_b DOUBLE, lon_b DOUBLE) RETURNS DECIMAL(8,3) "
        f"RETURN CAST({_arc_length_sql(('lat_a', 'lon_a'), ('lat_b', 'lon_b'))} AS DECIMAL(8,3))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_long_haul(distance DOUBLE) RETURNS BOOLEAN "
        f"RETURN distance > {LONG_HAUL_DISTANCE}"
    )

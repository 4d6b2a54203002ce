"""Distance calculations for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# SQL expression for the Manhattan distance in degrees from the cardholder's home to the merchant.
DEGREES_FROM_HOME = "(abs(lat - merch_lat) + abs(`long` - merch_long))"


def is_valid_coordinate(lat_col: str, long_col: str) -> Column:
    """Return false if either coordinate is out of range, else null if either is null, else true."""
    return F.expr(
        f"`{lat_col}` BETWEEN -90 AND 90 AND `{long_col}` BETWEEN -180 AND 180"
    )


def great_circle_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(long_b - long_a)
    )
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )

"""Coordinate join keys, great-circle distances and a global spatial grid."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def coordinate_key_sql(latitude: str, longitude: str, separator: str = "") -> str:
    """Build SQL that concatenates latitude and longitude into a string join key.

    Coordinates are rounded to ten decimal places, without exponents or trailing fractional zeros.
    The key is null if either coordinate is null, so rows without a location never match.
    """
    formatted = ", ".join(
        f"format_number(round(`{name}`, 10), '0.##########')"
        for name in (latitude, longitude)
    )
    key_sql = f"concat_ws(string(X'{separator.encode().hex()}'), {formatted})"
    # With CASE WHEN, a join's pushed-down null check simplifies to the condition and skips the formatting.
    return f"CASE WHEN `{latitude}` IS NOT NULL AND `{longitude}` IS NOT NULL THEN {key_sql} END"


def coordinate_key(latitude: str, longitude: str, separator: str = "") -> Column:
    return F.expr(coordinate_key_sql(latitude, longitude, separator))


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_angle = F.asin(
        F.sqrt(lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term)
    )
    # For antipodal points, floating-point error can push the sine above 1, making asin return NaN.
    return F.nanvl(half_angle, F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance rounded to the nearest metre."""
    return F.floor(great_circle_m(lat_a, lon_a, lat_b, lon_b) + 0.5)


@dataclass(frozen=True)
class Grid:
    """A spatial grid of latitude bands, each divided into cells at most `side_m` high and wide.

    Bands have fewer cells towards the poles and wrap around at the antimeridian, so cells are of
    similar size everywhere. Each cell has a single bigint id.
    """

    side_m: float

    @property
    def _step(self) -> float:
        return self.side_m / METRES_PER_DEGREE

    def band(self, latitude: Column) -> Column:
        return F.floor(latitude / self._step)

    def _cells_in(self, band: Column) -> Column:
        widest_latitude = F.least(F.abs(band), F.abs(band + 1)) * self._step
        return F.greatest(
            F.ceil(F.cos(F.radians(widest_latitude)) * (360 / self._step)), F.lit(1)
        )

    def _column(self, band: Column, longitude: Column) -> Column:
        return F.floor(longitude / 360 * self._cells_in(band))

    def cell_at(self, band: Column, column: Column) -> Column:
        return F.shiftleft(band, 32) + F.pmod(column, self._cells_in(band))

    def cell(self, latitude: Column, longitude: Column) -> Column:
        band = self.band(latitude)
        return self.cell_at(band, self._column(band, longitude))

    def bands_within(self, latitude: Column, radius_m: float) -> Column:
        """Return the latitude bands that intersect a circle of `radius_m` around a point."""
        radius_deg = radius_m / METRES_PER_DEGREE
        return F.sequence(
            self.band(latitude - radius_deg), self.band(latitude + radius_deg)
        )

    def columns_within(
        self, band: Column, latitude: Column, longitude: Column, radius_m: float
    ) -> Column:
        """Return the band's grid columns spanned by a circle of `radius_m` around a point, without duplicate cells."""
        sine = math.sin(radius_m / EARTH_RADIUS_M) / F.cos(F.radians(latitude))
        # The sine exceeds 1 when the circle contains a pole and therefore spans every longitude.
        delta_lon = F.nanvl(F.degrees(F.asin(sine)), F.lit(180.0))
        start = self._column(band, longitude - delta_lon)
        return F.sequence(
            start,
            F.least(
                self._column(band, longitude + delta_lon),
                start + self._cells_in(band) - 1,
            ),
        )

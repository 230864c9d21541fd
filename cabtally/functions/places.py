"""Column expressions that snap pickup coordinates to a grid.

Coordinates are first cast to 32-bit floats, the precision at which meters record them. Such
a float times 10,000 is exact in a double, so rounding half away from zero is also exact.

The larger expressions are cached because columns are immutable and slow to build.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtally.functions.measures import is_finite

GRID_KEYS = ("lat_key", "lon_key")
CELL_KEYS = ("lat_index", "lon_index")
CELLS_PER_DEGREE = 10_000

# An invalid coordinate's grid index can overflow a bigint. At or above `_HUGE_COORDINATE` degrees,
# the key is `(ln(degrees) + _LOG_SHIFT) * _LOG_STEPS` instead, which exceeds all regular keys and
# is precise enough to recover the original float exactly.
_HUGE_COORDINATE = 1e9
_LOG_SHIFT = 10_000
_LOG_STEPS = 2**32


def _point_coordinates() -> tuple[Column, Column]:
    latitude = F.col("pickup_latitude")
    longitude = F.col("pickup_longitude")
    return latitude.cast("float").cast("double"), longitude.cast("float").cast("double")


@cache
def has_known_point() -> Column:
    """Check that both coordinates are finite and not (0,0), the meter's sentinel for a missing position."""
    latitude, longitude = _point_coordinates()
    return (
        is_finite(latitude)
        & is_finite(longitude)
        & ((latitude != 0) | (longitude != 0))
    )


@cache
def has_point_on_earth() -> Column:
    """Check that latitude and longitude are within their valid ranges and not (0,0)."""
    latitude, longitude = _point_coordinates()
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


@cache
def cell_indexes() -> tuple[Column, ...]:
    """Return `lat_index` and `lon_index` for in-range coordinates, in integer ten-thousandths of a degree."""
    return tuple(
        (F.signum(degrees) * F.floor(F.abs(degrees) * CELLS_PER_DEGREE + 0.5))
        .try_cast("int")
        .alias(name)
        for degrees, name in zip(_point_coordinates(), CELL_KEYS)
    )


@dataclass(frozen=True)
class Grid:
    """A grid of cells labelled `(latitude,longitude)` with a fixed number of decimal places.

    Jobs group by the numeric `keys` and format the `label` afterwards, once per cell instead of
    once per trip. Signed zero is preserved: `-0.0000` and `0.0000` are different cells.
    """

    name: str
    decimals: int

    @cached_property
    def keys(self) -> tuple[Column, ...]:
        """The `lat_key` and `lon_key` columns for rows that satisfy `has_known_point`."""
        return tuple(
            self._snap(degrees).alias(key)
            for degrees, key in zip(_point_coordinates(), GRID_KEYS)
        )

    @cached_property
    def nullable_keys(self) -> tuple[Column, ...]:
        """The grid key columns for any trip; both are null unless `has_known_point` is true."""
        return tuple(
            F.when(has_known_point(), key).alias(name)
            for key, name in zip(self.keys, GRID_KEYS)
        )

    @cached_property
    def label(self) -> Column:
        """The cell label, formatted from the key columns."""
        latitude, longitude = (self._print(F.col(key)) for key in GRID_KEYS)
        return F.concat(F.lit("("), latitude, F.lit(","), longitude, F.lit(")")).alias(
            self.name
        )

    def _snap(self, degrees: Column) -> Column:
        """Encode a coordinate as grid steps from zero, using the bitwise complement if its sign is negative."""
        magnitude = F.abs(degrees)
        log_encoded_steps = (F.log(magnitude) + _LOG_SHIFT) * _LOG_STEPS
        steps = F.floor(
            F.when(
                magnitude < _HUGE_COORDINATE, magnitude * 10**self.decimals + 0.5
            ).otherwise(log_encoded_steps)
        )
        # -0.0 and 0.0 compare equal, so use the reciprocal to detect the sign.
        is_negative = F.when(degrees == 0, F.pow(degrees, -1)).otherwise(degrees) < 0
        return steps.bitwiseXOR(-is_negative.cast("long"))

    def _print(self, key: Column) -> Column:
        scale = 10**self.decimals
        steps = F.greatest(key, F.bitwise_not(key))
        fraction = F.lpad((steps % scale).cast("string"), self.decimals, "0")
        digits = F.concat(F.floor(steps / scale).cast("string"), F.lit("."), fraction)
        log_decoded_digits = F.format_string(
            f"%.{self.decimals}f", F.exp(steps / _LOG_STEPS - _LOG_SHIFT).cast("float")
        )
        sign = F.when(key < 0, "-").otherwise("")
        return F.concat(
            sign,
            F.when(steps > _LOG_SHIFT * _LOG_STEPS, log_decoded_digits).otherwise(
                digits
            ),
        )


LOCATION_GRID = Grid("location", 4)
AREA_GRID = Grid("area", 2)

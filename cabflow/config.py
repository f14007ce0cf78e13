"""Grid geometry and window defaults.

The grid is a fixed raster of square-ish cells laid over the city.  Cell
``1.1`` is the north-west corner; a label ``east.south`` counts cells east and
south from it, both starting at 1.  Only the grid's origin, the two steps and
the size are stored; everything else is derived in double precision on the
driver and enters plans as literals, so the bounds fold into the scan filters.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Grid:
    # Centre of cell 1.1 in degrees.
    center_latitude: float = 41.474937
    center_longitude: float = -74.913585
    # Cell height: 500 m over 111,320 m per degree of latitude.
    lat_step: float = 500 / 111320
    # Cell width in degrees of longitude.
    lon_step: float = 0.005681556
    # Cells per side.
    size: int = 300

    @property
    def north(self) -> float:
        return self.center_latitude + self.lat_step / 2

    @property
    def west(self) -> float:
        return self.center_longitude - self.lon_step / 2

    @property
    def south(self) -> float:
        return self.north - self.size * self.lat_step

    @property
    def east(self) -> float:
        return self.west + self.size * self.lon_step


DEFAULT_GRID = Grid()

# Report window length and ranking depth.
WINDOW_MINUTES = 30
TOP_K = 10
# Sliding windows start every SLIDE_MINUTES from midnight UTC.
SLIDE_MINUTES = 5
# Allowed lateness of drop-offs in the streaming jobs.
LATENESS_SECONDS = 60

"""Spatial grid expressions for fixed-size cells in degrees and quadkey-indexed map tiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandledger.functions.numbers import ColumnOrName, as_column


def cell_index(coordinate: ColumnOrName, cell_size: float) -> Column:
    """Return the grid cell index of a coordinate, rounding towards negative infinity."""
    return F.floor(as_column(coordinate) / cell_size)


def cell_id(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pack two 32-bit cell indexes into a single ID."""
    return F.shiftleft(as_column(x), 32).bitwiseOR(as_column(y).bitwiseAND(0xFFFFFFFF))


def is_quadkey(quadkey: ColumnOrName, zoom: int) -> Column:
    """Check whether a string is a valid quadkey at the given zoom level."""
    return as_column(quadkey).rlike(rf"^[0-3]{{{zoom}}}\z")


def quadkey_column(quadkey: ColumnOrName) -> Column:
    """Decode the tile column (x) from the low bit of each quadkey digit."""
    return F.conv(F.translate(quadkey, "0123", "0101"), 2, 10).try_cast("bigint")


def quadkey_row(quadkey: ColumnOrName) -> Column:
    """Decode the tile row (y) from the high bit of each quadkey digit."""
    return F.conv(F.translate(quadkey, "0123", "0011"), 2, 10).try_cast("bigint")

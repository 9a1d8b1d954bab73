"""Geohash cells as native column expressions.

The standard base-32 geohash: bits alternate starting with longitude, each bit
halving [-180, 180] or [-90, 90]; a value on a midpoint goes to the upper half;
180 and 90 fall in the last cell. The bit string is built with integer grid
indexes whose bits are interleaved with shifts and masks, so the whole expression
is arithmetic that Spark compiles into generated code.

Cell sizes (latitude x longitude): length 6 is 609.4 x 1200 m, 7 is 152.4 x 152.9 m,
8 is 19.0 x 38.2 m, 9 is 4.8 x 4.8 m.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The geohash base-32 alphabet (no a, i, l, o).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The same 32 symbols as digits of Spark's base-32 ``conv``.
CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate(text) -> Column:
    """Text coordinate -> double: trimmed, non-numbers and non-finite values null."""
    v = F.trim(_col(text)).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _grid(value: Column, low: float, span: float, bits: int) -> Column:
    """Grid index of ``value`` on ``2^bits`` cells; the top edge falls in the last cell.

    Branch-free and null-propagating (``idx - (idx >> bits)`` clamps ``2^bits`` to
    the last cell), so the index is a common subexpression evaluated once per row.
    """
    idx = F.floor((value - F.lit(low)) * F.lit(float(1 << bits)) / F.lit(span)).cast("long")
    return idx - F.shiftright(idx, bits)


def _place_bits(v: Column, bits: int, first_slot: int) -> Column:
    """Move bit ``j`` of ``v`` to bit ``2 * j + first_slot`` (one term per bit, so the
    expression grows linearly and ``v`` is shared by subexpression elimination)."""
    terms = [F.shiftleft(F.shiftright(v, j).bitwiseAND(F.lit(1)), 2 * j + first_slot) for j in range(bits)]
    out = terms[0]
    for t in terms[1:]:
        out = out.bitwiseOR(t)
    return out


def geohash_code(lng, lat, length: int = 8) -> Column:
    """The ``5 * length`` geohash bits as a long (length 1 to 12); null when invalid."""
    if not 1 <= length <= 12:
        raise ValueError("geohash length must be 1 to 12")
    lng, lat = _col(lng), _col(lat)
    valid = lng.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    lng, lat = F.when(valid, lng), F.when(valid, lat)
    total = 5 * length
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _grid(lng, -180.0, 360.0, lng_bits)
    y = _grid(lat, -90.0, 180.0, lat_bits)
    # Longitude bits take the even positions counted from the most significant bit.
    # With an odd total, the last (least significant) bit is a longitude bit.
    # Invalid input is null in x and y and stays null: no branch around the bits.
    odd = total % 2
    return _place_bits(x, lng_bits, 1 - odd).bitwiseOR(_place_bits(y, lat_bits, odd))


def cell_place(lng, lat, length: int) -> tuple[Column, Column]:
    """Column and row of the geohash cell of a point, counted from longitude -180 and latitude -90."""
    lng_bits, lat_bits = (5 * length + 1) // 2, 5 * length // 2
    return _grid(_col(lng), -180.0, 360.0, lng_bits), _grid(_col(lat), -90.0, 180.0, lat_bits)


def code_to_cell(code: Column, length: int) -> Column:
    """Geohash bits -> base-32 text of ``length`` characters."""
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), length, "0")
    return F.translate(F.lower(digits), CONV_DIGITS, ALPHABET)


def geohash(lng, lat, length: int = 8) -> Column:
    """Base-32 geohash cell of (longitude, latitude) doubles; null when either is invalid."""
    return code_to_cell(geohash_code(lng, lat, length), length)


def cell_to_code(cell) -> Column:
    """Geohash text -> its bits as a long (case-insensitive); null for text outside the alphabet."""
    c = F.lower(_col(cell))
    ok = c.rlike(f"^[{ALPHABET}]{{1,12}}$")
    digits = F.translate(c, ALPHABET, CONV_DIGITS)
    return F.when(ok, F.conv(digits, 32, 10).cast("long"))


def geohash_steps(cell_a, cell_b) -> Column:
    """Steps between two cells of equal length along the geohash curve (not metres)."""
    a, b = cell_to_code(cell_a), cell_to_code(cell_b)
    same_len = F.length(_col(cell_a)) == F.length(_col(cell_b))
    return F.when(same_len, F.abs(a - b))

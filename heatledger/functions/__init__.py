"""Column-level helpers: text parsing, calendar arithmetic and geometry."""

from heatledger.functions.geo import haversine_km
from heatledger.functions.parsing import (
    DECIMAL_NUMERAL,
    century_index,
    decade_of,
    drop_last_char,
    hemisphere_letter,
    is_numeral,
    iso_date,
    month_from_index,
    month_index,
    numeral,
    signed_coordinate,
)

__all__ = [
    "DECIMAL_NUMERAL",
    "century_index",
    "decade_of",
    "drop_last_char",
    "haversine_km",
    "hemisphere_letter",
    "is_numeral",
    "iso_date",
    "month_from_index",
    "month_index",
    "numeral",
    "signed_coordinate",
]

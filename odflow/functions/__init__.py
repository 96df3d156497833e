"""Column expressions shared by the operators; all are Spark built-ins, so they stay in codegen."""

from odflow.functions.geo import haversine_km, unit_vector
from odflow.functions.parsing import parse_coordinate, parse_day_first_time, parse_iso_time
from odflow.functions.timefn import minute_index, ntz_literal

__all__ = [
    "haversine_km",
    "unit_vector",
    "parse_coordinate",
    "parse_day_first_time",
    "parse_iso_time",
    "minute_index",
    "ntz_literal",
]

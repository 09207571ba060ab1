"""Column expressions shared by the operators."""

from stationflow.functions.rounding import (
    floor_div, mean_places, occupancy_units, round_half_away, round_ratio, scaled,
)

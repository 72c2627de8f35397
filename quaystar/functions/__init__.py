"""Column expressions shared by the operators and jobs; all run inside the JVM except
``normal_name``, a vectorised pandas UDF for Unicode normalisation."""

from quaystar.functions.keys import composite_label, direction_id, hash_key, prefix_colour
from quaystar.functions.timestamps import exact_seconds_between, instant, seconds_between, wall_clock
from quaystar.functions.geo import great_circle_m
from quaystar.functions.text import normal_name

__all__ = [
    "composite_label",
    "direction_id",
    "hash_key",
    "prefix_colour",
    "instant",
    "seconds_between",
    "exact_seconds_between",
    "wall_clock",
    "great_circle_m",
    "normal_name",
]

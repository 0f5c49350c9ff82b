"""Column expressions shared by every job.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from headway.functions.geo import EARTH_RADIUS_M, haversine_m
from headway.functions.text import (java_trim, parse_coordinate, signed_digits,
                                    signed_long)
from headway.functions.time import (clock_seconds, epoch_hour, local_hour,
                                    local_offset_seconds, service_day_origin,
                                    service_seconds, strict_day_seconds)
from headway.functions.stats import nearest_rank

__all__ = [
    "EARTH_RADIUS_M", "haversine_m", "java_trim", "parse_coordinate", "signed_digits",
    "signed_long", "clock_seconds", "epoch_hour", "local_hour", "local_offset_seconds",
    "service_day_origin", "service_seconds", "strict_day_seconds", "nearest_rank",
]

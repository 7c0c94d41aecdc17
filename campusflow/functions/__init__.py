"""Column expressions shared by the warehouse layers."""

from campusflow.functions.casts import (int32_is_valid, iso_date_is_valid, rounded_fraction,
                                        strip_space, to_date_strict, to_int32, to_wall_clock)

__all__ = ["int32_is_valid", "iso_date_is_valid", "rounded_fraction", "strip_space",
           "to_date_strict", "to_int32", "to_wall_clock"]

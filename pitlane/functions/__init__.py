"""Column expressions shared by the operators."""

from pitlane.functions.columns import (
    acceleration_status,
    corner_status,
    ieee_divide,
    nan_to_null,
    offset_seconds,
    safe_divide,
)

__all__ = [
    "acceleration_status",
    "corner_status",
    "ieee_divide",
    "nan_to_null",
    "offset_seconds",
    "safe_divide",
]

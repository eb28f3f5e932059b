"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from fleetlens.functions.columns import (
    decimal_number,
    is_decimal_text,
    nan_to_null,
    positive,
    strip_ws,
    text_nan_to_null,
)

__all__ = [
    "decimal_number",
    "is_decimal_text",
    "nan_to_null",
    "positive",
    "strip_ws",
    "text_nan_to_null",
]

"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from meterlake.functions.columns import (
    clean_name,
    exact_sum,
    folder_of,
    format_amount,
    money_units,
    month_key,
    na_to_null,
    nan_to_null,
    parse_location_id,
    row_fingerprint,
    units_total,
)

__all__ = [
    "clean_name",
    "exact_sum",
    "folder_of",
    "format_amount",
    "money_units",
    "month_key",
    "na_to_null",
    "nan_to_null",
    "parse_location_id",
    "row_fingerprint",
    "units_total",
]

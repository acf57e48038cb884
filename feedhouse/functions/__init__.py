"""Column expressions shared by the operators; all are Spark built-ins, so they
stay inside whole-stage code generation."""

from feedhouse.functions.casts import lenient_date, lenient_decimal, strict_date, strict_decimal
from feedhouse.functions.periods import month_key, months_between_keys, add_months_key
from feedhouse.functions.text import csv_cells, fixed_field, header_names, trim_spaces, utc_date, utc_month_start

__all__ = [
    "lenient_date",
    "lenient_decimal",
    "strict_date",
    "strict_decimal",
    "month_key",
    "months_between_keys",
    "add_months_key",
    "csv_cells",
    "header_names",
    "trim_spaces",
    "fixed_field",
    "utc_date",
    "utc_month_start",
]

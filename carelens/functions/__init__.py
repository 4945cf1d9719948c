"""Column helpers: exact rounding, canonical statuses and calendar labels."""

from carelens.functions.columns import (
    canonical,
    canonical_payment_status,
    canonical_status,
    day_number,
    half_up_quotient,
    list_position,
    month_label,
    percent,
    rounded_mean,
    rounded_mean_decimal,
    valid_score,
    weekday_name,
    year_week,
)

__all__ = [
    "canonical",
    "canonical_payment_status",
    "canonical_status",
    "day_number",
    "half_up_quotient",
    "list_position",
    "month_label",
    "percent",
    "rounded_mean",
    "rounded_mean_decimal",
    "valid_score",
    "weekday_name",
    "year_week",
]

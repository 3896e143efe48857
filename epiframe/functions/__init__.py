"""Column expressions shared by every analysis: days and periods, rates, text."""

from epiframe.functions.dates import (
    month_label,
    month_of_year,
    parse_day,
    quarter_label,
    report_day,
    week_label,
    weekday_name,
    year_label,
)
from epiframe.functions.numeric import human_size, pct, ratio_percent

__all__ = [
    "human_size",
    "month_label",
    "month_of_year",
    "parse_day",
    "pct",
    "quarter_label",
    "ratio_percent",
    "report_day",
    "week_label",
    "weekday_name",
    "year_label",
]

"""Column expressions: see :mod:`meterline.functions.columns` and
:mod:`meterline.functions.declared_types`."""

from meterline.functions.columns import (
    bucket_upper_bound,
    duration_micros,
    floor_div,
    format_statistic,
    hour_of_day,
    pickup_date,
    render_line,
    strip_whitespace,
    truncate_bucket,
    wall_clock,
    whole_number,
)
from meterline.functions.declared_types import (
    DeclaredColumn,
    default_value,
    parse_header,
    parse_headers,
    parse_text,
    spark_type,
)

__all__ = [
    "DeclaredColumn",
    "bucket_upper_bound",
    "default_value",
    "duration_micros",
    "floor_div",
    "format_statistic",
    "hour_of_day",
    "parse_header",
    "parse_headers",
    "parse_text",
    "pickup_date",
    "render_line",
    "spark_type",
    "strip_whitespace",
    "truncate_bucket",
    "wall_clock",
    "whole_number",
]

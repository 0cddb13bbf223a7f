"""Column-level functions: text cleaning, dates and rounding."""

from lumbung.functions.dates import (
    CALENDAR_RANGE,
    NANOSECOND_RANGE,
    OPEN_END,
    academic_semester,
    calendar_attributes,
    elapsed_days,
    elapsed_days_exact,
    month_name,
    null_outside,
    on_day_after,
    weekday_name,
    within,
)
from lumbung.functions.numbers import round_half_even
from lumbung.functions.text import (
    capitalize_first,
    clean_email,
    clean_label,
    collapse_whitespace,
    compact_degrees,
    flag_equals,
    has_at_sign,
    normalized_action,
    punctuate_degrees,
    replace_in_order,
    strip_text,
    title_case,
)

__all__ = [
    "CALENDAR_RANGE",
    "NANOSECOND_RANGE",
    "OPEN_END",
    "academic_semester",
    "calendar_attributes",
    "capitalize_first",
    "clean_email",
    "clean_label",
    "collapse_whitespace",
    "compact_degrees",
    "elapsed_days",
    "elapsed_days_exact",
    "flag_equals",
    "has_at_sign",
    "month_name",
    "normalized_action",
    "null_outside",
    "on_day_after",
    "punctuate_degrees",
    "replace_in_order",
    "round_half_even",
    "strip_text",
    "title_case",
    "weekday_name",
    "within",
]

"""Scalar column expressions: lenient parsing, grade cleaning, flags and decisions."""

from eventcast.functions.cleaning import (
    clean_grade,
    day_number,
    decide_fail,
    fail_label,
    has_violation,
    is_critical,
    lenient_number,
    lookback_bound,
    strict_day,
    strip_unicode_space,
)

__all__ = [
    "clean_grade",
    "day_number",
    "decide_fail",
    "fail_label",
    "has_violation",
    "is_critical",
    "lenient_number",
    "lookback_bound",
    "strict_day",
    "strip_unicode_space",
]

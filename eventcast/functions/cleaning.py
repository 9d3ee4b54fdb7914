"""Column expressions that turn raw source text into typed values.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM. Unreadable input becomes null rather
than an error: a dirty row should lose one value, not stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space: the characters Python's str.isspace() accepts, in code
# point order (Spark's trim() only removes the ASCII space).
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# 'YYYY-MM-DD', alone or followed by 'T' and a time of day.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?\z"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Spellings of infinity that a lenient number parser accepts, lower-cased.
POSITIVE_INFINITY = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY = ["-inf", "-infinity"]


def strip_unicode_space(c: Column) -> Column:
    """Remove Unicode white space at both ends of a string.

    ``btrim`` with an explicit character set does this without a regular
    expression, which matters on a column read for every raw row.
    """
    return F.btrim(c, F.lit(UNICODE_SPACE))


def strict_day(c: Column, data_type: T.DataType | None = None) -> Column:
    """Visit day of a raw date value.

    Text must start with a real calendar day written ``YYYY-MM-DD``, alone or
    followed by ``T`` and a time; anything else gives null. Typed dates pass
    through and timestamps lose their time of day.
    """
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c.cast("string")
    return F.when(
        text.rlike(ISO_DAY_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def clean_grade(c: Column, valid: tuple[str, ...] = ("A", "B", "C")) -> Column:
    """Letter grade: stripped of Unicode white space and upper-cased; anything
    outside ``valid`` becomes null."""
    v = F.upper(strip_unicode_space(c.cast("string")))
    return F.when(v.isin(*valid), v)


def lenient_number(c: Column, data_type: T.DataType | None = None) -> Column:
    """Numeric value of a raw measure, or null when it is not a plain number.

    Accepts an optionally signed decimal with optional fraction and exponent,
    surrounded by any white space, and the spellings of infinity. 'NaN', '10F',
    'n/a' and empty text give null. There is no range check.
    """
    if isinstance(data_type, T.NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    t = strip_unicode_space(c.cast("string"))
    low = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(low.isin(*POSITIVE_INFINITY), F.lit(float("inf")))
        .when(low.isin(*NEGATIVE_INFINITY), F.lit(float("-inf")))
    )


def has_violation(c: Column) -> Column:
    """A row cites a violation when its code is present; an empty code counts."""
    return c.isNotNull()


def is_critical(c: Column, critical_value: str = "CRITICAL") -> Column:
    """Critical when the flag, upper-cased but not trimmed, equals ``critical_value``."""
    return F.coalesce(F.upper(c.cast("string")) == F.lit(critical_value), F.lit(False))


def fail_label(grade: Column, fail_grades: tuple[str, ...] = ("B", "C")) -> Column:
    """1 when the grade is a failing one, else 0."""
    return F.coalesce(grade.isin(*fail_grades), F.lit(False)).cast("int")


def decide_fail(p_fail: Column, threshold: Column | float) -> Column:
    """Decision of a score at a threshold: fail when ``p_fail >= threshold``.

    A null or NaN score is decided not fail (SQL would treat NaN as the largest
    double and call it a fail).
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce((p_fail >= t) & ~F.isnan(p_fail), F.lit(False))


def lookback_bound(as_of: Column, years: int) -> Column:
    """The as-of day's month and day, ``years`` years earlier.

    29 February maps to 28 February when the target year has none.
    """
    return F.add_months(as_of, -12 * int(years))


def day_number(day: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(day)
